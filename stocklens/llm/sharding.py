"""Assigning records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stocklens.sources.tables import read_table

# Slots are numbered within this many buckets per shard, so no task sorts a whole shard.
BUCKETS = 1024


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard whose score for ``key`` is highest.

    Shard ``s`` scores ``-weight / ln(u)`` with ``u`` drawn from a hash of ``(key, s)``.
    Scores of different shards are independent, so adding a shard moves records only into
    it, and raising a weight moves records only towards that shard. A null key hashes like
    any other value.
    """
    def score(shard: int, weight: float) -> Column:
        # The top 52 bits of the hash, centred in their cell, give 0 < u < 1 exactly.
        cell = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double")
        return F.struct((F.lit(-float(weight)) / F.log((cell + 0.5) / 2.0**52)).alias("score"),
                        F.lit(shard).alias("shard"))

    return F.array_max(F.array(*(score(s, w) for s, w in enumerate(weights))))["shard"]


def assign_slots(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard, in a fixed order.

    Rows are counted per shard and key bucket first; each bucket then numbers its own rows
    from the count of the buckets before it. Rows with equal keys follow the order of
    their other columns.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(BUCKETS))
    before = Window.partitionBy("shard_of").orderBy("slot_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(F.col(shard).alias("shard_of"), bucket.alias("slot_bucket")).count()
        .select("shard_of", "slot_bucket",
                F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy(shard, "slot_bucket").orderBy(key, *(
        c for c in rows.columns if c not in (shard, key)))
    numbered = rows.withColumn("slot_bucket", bucket).withColumn(
        "rank_in_bucket", F.row_number().over(within))
    # At most shards x BUCKETS offsets exist, whatever the number of rows.
    return numbered.join(F.broadcast(offsets), (F.col(shard) == F.col("shard_of")) & (
        numbered["slot_bucket"] == offsets["slot_bucket"])).select(
        *rows.columns, (F.col("offset") + F.col("rank_in_bucket") - 1).alias("slot"))


def shard_documents(documents: DataFrame, weights: list[float]) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)`` per document.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    ``grown_shard`` is the shard after one more of mean weight joins.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    grown = [*weights, sum(weights) / len(weights)]
    placed = documents.select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return assign_slots(placed, "shard", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 equal shards; only the document's key decides its shard."""
    return shard_documents(read_table(spark, data_dir, "documents"), [1.0] * 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
