"""Readers for the stored parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.schema import LISTING_COLUMNS, PRICE_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw daily price feed, in its nine stored columns."""
    return read_table(spark, data_dir, "price_history").select(*PRICE_COLUMNS)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company listings, one row per listing (tickers may repeat)."""
    return read_table(spark, data_dir, "company_listings").select(*LISTING_COLUMNS)


def read_stock_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the delimited stock files as ``(path, line_no, line)``."""
    return read_table(spark, data_dir, "stock_file_lines").select("path", "line_no", "line")
