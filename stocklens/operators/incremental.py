"""Mergeable yearly statistics: partial aggregates that combine across batches.

Each ``(ticker, name, year)`` keeps the smallest and largest ``(date, close)``, the
price extremes, the volume sum and count and the row count. Two states of the same
key combine by min, max and sum, so new price rows update only the keys they touch
and the result equals a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import percent_change, round2

KEYS = ["ticker", "name", "year"]
STATE_SCHEMA = (
    "ticker string, name string, year int, first struct<d: date, c: double>, "
    "last struct<d: date, c: double>, min_low double, max_high double, volume_sum long, "
    "volume_n long, n_rows long")


def partial_state(stocks: DataFrame) -> DataFrame:
    """The mergeable state of a set of stocks rows."""
    dated_close = F.when(F.col("close").isNotNull() & F.col("date").isNotNull(),
                         F.struct(F.col("date").alias("d"), F.col("close").alias("c")))
    return (
        stocks.where(F.col("year").isNotNull())
        .groupBy(*KEYS)
        .agg(
            F.min(dated_close).alias("first"),
            F.max(dated_close).alias("last"),
            F.min("low").alias("min_low"),
            F.max("high").alias("max_high"),
            F.sum("volume").alias("volume_sum"),
            F.count("volume").alias("volume_n"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine states of the same keys into one row per key."""
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.groupBy(*KEYS).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("min_low").alias("min_low"),
        F.max("max_high").alias("max_high"),
        F.sum("volume_sum").alias("volume_sum"),
        F.sum("volume_n").alias("volume_n"),
        F.sum("n_rows").alias("n_rows"),
    )


def stats_of_state(state: DataFrame) -> DataFrame:
    """Yearly statistics per stock from a state table."""
    avg = F.when(F.col("volume_n") > 0, F.col("volume_sum") / F.col("volume_n"))
    return state.select(
        *KEYS,
        round2(percent_change(F.col("first.c"), F.col("last.c"))).alias("percent_change"),
        F.col("min_low").alias("min_price"),
        F.col("max_high").alias("max_price"),
        round2(avg).alias("avg_volume"),
    )
