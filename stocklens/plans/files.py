"""Typed scans of the delimited stock files stored as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.session import new_work_path
from stocklens.sources import stock_files
from stocklens.sources.tables import read_stock_lines


def read_stock_lines_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines whose numbers and dates convert, as typed rows."""
    return stock_files.read_lines_validated(read_stock_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Rejected lines with the reason each failed, written to a quarantine table."""
    output = output or new_work_path(spark, "quarantine")
    bad = stock_files.quarantine_lines(read_stock_lines(spark, data_dir))
    bad.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def read_stock_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line as a typed row, with fields that do not convert set to null."""
    return stock_files.read_lines_lenient(read_stock_lines(spark, data_dir))
