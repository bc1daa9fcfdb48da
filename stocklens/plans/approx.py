"""Approximate summaries of the stocks table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import approx
from stocklens.plans.inputs import load_stocks


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of yearly changes per industry and year."""
    return approx.change_quantiles(load_stocks(spark, data_dir))


def approx_daily_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of daily volume per stock and year."""
    return approx.daily_volume_quantiles(load_stocks(spark, data_dir))


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct traded stocks per exchange and year."""
    return approx.distinct_tickers(load_stocks(spark, data_dir))


def approx_top_volume_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the stocks holding at least one percent of the traded volume."""
    return approx.top_volume_tickers(load_stocks(spark, data_dir))
