"""Exact, seeded sampling with replacement, independent of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.session import stored

# Rows are numbered within this many hash buckets, each by one task.
BUCKETS = 4096
# A row with more copies than this is counted instead of sorted. Its copies are numbered in
# blocks of this many, which any task can take.
BLOCK = 1 << 16


def number_rows(df: DataFrame) -> DataFrame:
    """``df`` with ``_row``, numbers from 0 in an order fixed by the rows' content alone.

    Rows are sent once, to their hash bucket, and numbered there from the count of the buckets
    before it. Rows with very many copies are only counted, and come last. The result is
    stored, so several samples can share it.
    """
    cols = df.columns
    rows = df.withColumn("_hash", F.xxhash64(*cols))
    bucket = F.pmod("_hash", F.lit(BUCKETS)).alias("_bucket")
    counts = rows.groupBy("_hash").count()
    # One pass over the rows finds the size of each bucket and the frequent rows. The table has
    # BUCKETS rows at most, and one more for each BLOCK rows of input.
    often = F.when(F.col("count") > BLOCK, F.col("_hash")).alias("_frequent")
    sizes = stored(counts.groupBy(bucket, often).agg(F.sum("count").alias("_size")), "sizes")
    frequent = F.broadcast(sizes.where("_frequent IS NOT NULL").select(
        F.col("_frequent").alias("_hash")))
    usual_sizes = sizes.where("_frequent IS NULL")
    n_sorted = usual_sizes.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = usual_sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*cols)) - 1
    usual = rows.join(frequent, "_hash", "left_anti").select(*cols, bucket).withColumn(
        "_place", place).join(F.broadcast(offsets), "_bucket").select(
        *cols, (F.col("_offset") + F.col("_place")).alias("_row"))
    # One row for each BLOCK rows of input at most.
    earlier = Window.orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    first = F.lit(n_sorted) + F.coalesce(F.sum("_copies").over(earlier), F.lit(0))
    blocks = rows.join(frequent, "_hash", "left_semi").groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_copies")).withColumn("_first", first).withColumn(
        "_end", F.col("_first") + F.col("_copies")).select(*cols, "_end", F.explode(F.sequence(
            "_first", F.col("_end") - 1, F.lit(BLOCK).cast("long"))).alias("_start"))
    # With a fixed number of partitions, few short rows that stand for many copies stay apart.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = blocks.repartition(partitions, "_start").select(*cols, F.explode(F.sequence(
        "_start", F.least(F.col("_start") + BLOCK, "_end") - 1)).alias("_row"))
    return stored(usual.unionByName(copies), "numbered")


def sample_exact(numbered: DataFrame, n_draws: int, seed: int = 42, n_rows: int | None = None,
                 every_row: bool = False) -> DataFrame:
    """Exactly ``n_draws`` rows drawn uniformly with replacement, seeded.

    ``numbered`` comes from :func:`number_rows`. Draw ``j`` picks row ``hash(seed, j) mod N``;
    draws are counted per row and joined to the rows, so no row list passes through the driver.
    ``n_rows`` is N if it is known already. ``every_row`` adds each row once to those drawn, in
    the same pass over the rows.
    """
    n = numbered.count() if n_rows is None else n_rows
    cols = [c for c in numbered.columns if c != "_row"]
    if n == 0 or n_draws <= 0:
        return numbered.select(*cols) if every_row else numbered.select(*cols).limit(0)
    draws = (
        numbered.sparkSession.range(n_draws)
        .select(F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(n)).alias("_row"))
        .groupBy("_row").agg(F.count(F.lit(1)).alias("_copies"))
    )
    if every_row:
        # The draws of a partition are two numbers for each of its rows at most, so they fit in a
        # hash table. A merge join would sort the whole rows.
        counted = numbered.join(draws.hint("shuffle_hash"), "_row", "left")
    else:
        counted = numbered.join(draws, "_row")
    copies = F.coalesce("_copies", F.lit(0)).cast("int")
    return counted.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0 if every_row else 1), copies))).select(*cols)


def upsample(numbered: DataFrame, extra_fraction: float, seed: int = 42,
             n_rows: int | None = None) -> DataFrame:
    """All rows of a :func:`number_rows` table and ``floor(N * extra_fraction)`` redrawn ones.
    Callers that draw several samples count the rows once and give N as ``n_rows``."""
    n = numbered.count() if n_rows is None else n_rows
    return sample_exact(numbered, math.floor(n * extra_fraction), seed, n, every_row=True)
