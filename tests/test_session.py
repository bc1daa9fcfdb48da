"""Stored steps leave no shuffle files behind; texts travel in small batches."""

from __future__ import annotations

import time

import pyarrow as pa
import pytest

from stocklens.session import BATCH_ROWS, TEXTS_IN_BATCH, checkpointed, map_texts, stored


def shuffle_files(spark) -> set[str]:
    """Names of the shuffle files that the local session holds on disk."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = disk.getAllFiles().mkString("\n").splitlines()
    return {name for name in names if "/shuffle_" in name}


@pytest.mark.parametrize("keep", [checkpointed, lambda df: stored(df, "counts")],
                         ids=["checkpointed", "stored"])
def test_stored_steps_free_their_shuffles(spark, keep):
    counts = spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count()
    before = shuffle_files(spark)
    kept = keep(counts)
    deadline = time.time() + 10  # Spark deletes them in the background
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert kept.count() == counts.count() == 10


def test_texts_travel_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    session = spark.newSession()
    session.conf.unset(BATCH_ROWS)
    texts = session.range(0, 1200, 1, 1).selectExpr("concat('text ', id) AS text")
    found = [row.n for row in map_texts(texts, sizes, "n long").collect()]
    assert sum(found) == 1200 and max(found) == TEXTS_IN_BATCH
    session.conf.set(BATCH_ROWS, "700")  # the session's own choice stays
    assert [row.n for row in map_texts(texts, sizes, "n long").collect()] == [700, 500]
