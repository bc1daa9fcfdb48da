"""Exact duplicates: frequent texts are settled by a broadcast, the others by a shuffle."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklens.session import checkpointed
from stocklens.sources.tables import read_table

# Digests counted at a time. At most this many texts count as frequent, each of them in more
# than one of COUNTERS + 1 equal shares of all rows; no text in more than two shares is missed.
COUNTERS = 1024


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case, as binary; a null text counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded, 256))


def _count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The Misra-Gries counters ``(digest, n)`` of one task's digests."""
    counts: Counter = Counter()
    for batch in batches:
        counts.update(batch.column(0).to_pylist())
        if len(counts) > COUNTERS:
            # Taking the same number from every counter leaves COUNTERS of them at most.
            level = sorted(counts.values(), reverse=True)[COUNTERS]
            counts = Counter({digest: n - level for digest, n in counts.items() if n > level})
    yield pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
        ["digest", "n"])


def frequent_winners(digests: DataFrame) -> DataFrame:
    """``(digest, winner, group_size)`` of the frequent digests, ``COUNTERS`` rows at most.

    Counters may be too low but never too high, so a second pass counts the candidates
    exactly and finds the row of each that stays: the largest ``(doc_id, row)``.
    """
    counters = digests.select("digest").mapInArrow(_count_frequent, "digest binary, n long")
    share = digests.count() / (COUNTERS + 1)
    candidates = counters.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > share)
    return checkpointed(
        digests.join(F.broadcast(candidates.select("digest")), "digest").groupBy("digest").agg(
            F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")))


def _row_digests(documents: DataFrame) -> DataFrame:
    """``(doc_id, digest, row)``, stored, with a number of its own for each row."""
    return checkpointed(documents.select(
        "doc_id", text_digest(F.col("text")).alias("digest"),
        F.monotonically_increasing_id().alias("row")))


def group_copies(documents: DataFrame) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)`` per row of ``documents(doc_id, text)``.

    Rows are copies when their texts are equal but for the case of A-Z; null and empty texts
    are equal. The copy with the largest doc_id stays, one of them if several have it; a null
    doc_id comes last. Frequent texts meet their winner in every task; only the rest is
    shuffled, so no task gets a large group.
    """
    digests = _row_digests(documents)
    marked = digests.join(F.broadcast(frequent_winners(digests)), "digest", "left")
    copies = Window.partitionBy("digest")
    rare = marked.where("winner IS NULL").withColumn(
        "winner", F.max(F.struct("doc_id", "row")).over(copies)).withColumn(
        "group_size", F.count("*").over(copies))
    return marked.where("winner IS NOT NULL").unionByName(rare).select(
        "doc_id", "digest", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The row of each group of copies that stays, with its own columns.

    Copies of frequent texts are dropped where they are read and never shuffled.
    """
    winners = frequent_winners(_row_digests(documents)).select("digest", "winner")
    rows = documents.select(F.struct("*").alias("document"), text_digest(F.col("text")).alias("digest"))
    left = rows.join(F.broadcast(winners), "digest", "left").where(
        F.col("winner").isNull() | F.col("document.doc_id").eqNullSafe(F.col("winner.doc_id")))
    order = Window.partitionBy("digest").orderBy(F.desc("document.doc_id"))
    return left.withColumn("place", F.row_number().over(order)).where("place = 1").select("document.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and how many copies there are."""
    return group_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
