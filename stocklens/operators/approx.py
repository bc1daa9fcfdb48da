"""Approximate summaries that stay one pass and bounded in memory at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.industry import GROUP_KEYS, ticker_year_summary

# Sketch accuracy for quantiles: the rank error is at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def change_quantiles(stocks: DataFrame) -> DataFrame:
    """Per industry and year: count, approximate median and 90th percentile of the
    tickers' unrounded yearly changes."""
    summary = ticker_year_summary(stocks)
    q = F.percentile_approx("percent_change", [0.5, 0.9], ACCURACY)
    return (
        summary.groupBy(*GROUP_KEYS)
        .agg(F.count("percent_change").alias("n_tickers"), q.alias("q"))
        .select(*GROUP_KEYS, "n_tickers",
                F.when(F.col("n_tickers") > 0, F.col("q")[0]).alias("p50"),
                F.when(F.col("n_tickers") > 0, F.col("q")[1]).alias("p90"))
    )


def daily_volume_quantiles(stocks: DataFrame) -> DataFrame:
    """Per ticker and year: count, approximate median and 95th percentile of daily volume."""
    q = F.percentile_approx("volume", [0.5, 0.95], ACCURACY)
    return (
        stocks.where(F.col("year").isNotNull() & F.col("volume").isNotNull())
        .groupBy("ticker", "year")
        .agg(F.count("volume").alias("n_days"), q.alias("q"))
        .select("ticker", "year", "n_days",
                F.col("q")[0].alias("median_volume"), F.col("q")[1].alias("p95_volume"))
    )


def distinct_tickers(stocks: DataFrame) -> DataFrame:
    """Per exchange and year, the estimated number of distinct traded tickers."""
    return (
        stocks.where(F.col("year").isNotNull())
        .groupBy("exchange", "year")
        .agg(F.approx_count_distinct("ticker", DISTINCT_RSD).alias("n_tickers"))
    )


def top_volume_tickers(stocks: DataFrame, share: float = 0.01) -> DataFrame:
    """Per year, the tickers holding at least ``share`` of the year's traded volume.

    Volumes are summed per (year, ticker) with map-side partial aggregation, which is
    exact and already small (tickers times years), so the reported totals carry no
    sketch error; the yearly totals come from that same aggregate.
    """
    per_ticker = (
        stocks.where(F.col("year").isNotNull())
        .groupBy("year", "ticker").agg(F.sum("volume").alias("est_volume"))
    )
    total = F.sum("est_volume").over(Window.partitionBy("year"))
    return (
        per_ticker.withColumn("total", total)
        .where((F.col("total") > 0) & (F.col("est_volume") >= F.col("total") * share))
        .select("year", "ticker", "est_volume")
    )
