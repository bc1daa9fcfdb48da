"""Session settings and the shared work folder that jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Whole texts are long, and both the JVM and the Python worker hold copies of a batch.
TEXTS_IN_BATCH = 500

# Settings the jobs are tuned for: adaptive execution re-plans joins and splits skewed
# partitions at run time, and all dates and timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state grows with every stock and day, so it is kept on disk.
    STATE_STORE: STATE_ON_DISK,
}


def build_session(master: str = "local[*]", app_name: str = "stocklens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; on a cluster this must name a shared file
    system. Only a local session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="stocklens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries planned and run in this context delete their shuffle files as they end.

    Otherwise these stay until the driver happens to collect its garbage, so a job of many
    steps holds the shuffles of all of them on disk.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def map_texts(rows: DataFrame,
              function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` for rows that hold whole texts.

    Spark's own batches of 10,000 rows can hold all texts of a task at once. Unless the session
    names a number of rows, it uses smaller batches from here on, as Spark reads the setting
    only when the result is computed.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_ROWS, None) is None:
        conf.set(BATCH_ROWS, str(TEXTS_IN_BATCH))
    return rows.mapInArrow(function, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one result feeds both a written report and the returned frame, so the
    plan runs once and a lost executor re-reads the checkpoint instead of recomputing.
    """
    work_dir(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        # A plan of its own, so that other uses of ``df`` don't look for the deleted files.
        return df.select("*").checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the work folder and read it back.

    Serves the same end as :func:`checkpointed` for large results: the files are compressed,
    and their size lets Spark choose the joins that follow.
    """
    path = new_work_path(df.sparkSession, label)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
