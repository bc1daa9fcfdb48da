"""Jobs one and two as SQL jobs over a catalog table of the stock files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators.industry import industry_report
from stocklens.operators.yearly import yearly_stock_stats
from stocklens.session import checkpointed, new_work_path
from stocklens.sources.catalog import (
    read_stocks_inferred, register_stock_table, write_stock_files,
)
from stocklens.sources.sinks import write_tsv
from stocklens.sources.tables import read_stock_lines

TABLE_NAME = "stocks"

# The rows a table job reads: every leniently parsed line with a date and a year.
DATED_ROWS_SQL = f"SELECT * FROM {TABLE_NAME} WHERE date IS NOT NULL AND year IS NOT NULL"


def stored_files(spark: SparkSession, data_dir: str) -> str:
    """Write the stored lines back out as files in the work folder and return their folder."""
    location = new_work_path(spark, "stock-files")
    write_stock_files(read_stock_lines(spark, data_dir), location)
    return location


def stock_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock files registered as a table for SQL, read back by its name."""
    return register_stock_table(spark, TABLE_NAME, stored_files(spark, data_dir))


def read_stock_lines_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock files read with names and types that Spark infers."""
    return read_stocks_inferred(spark, stored_files(spark, data_dir))


def stock_stats_table_job(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Job one: register the files as a table, compute yearly statistics per stock and
    write them tab-separated, ordered by ticker and year."""
    stock_catalog_table(spark, data_dir)
    stats = checkpointed(yearly_stock_stats(spark.sql(DATED_ROWS_SQL)))
    write_tsv(stats.orderBy("ticker", "year", "name"),
              output or new_work_path(spark, "stock-stats-tsv"))
    return stats


def industry_report_table_job(spark: SparkSession, data_dir: str,
                              output: str | None = None) -> DataFrame:
    """Job two: register the files as a table, compute the row-weighted industry report
    and write it tab-separated, ordered by sector and industry change descending."""
    stock_catalog_table(spark, data_dir)
    report = checkpointed(industry_report(spark.sql(DATED_ROWS_SQL), weighted=True))
    ordered = report.orderBy(F.col("sector"), F.col("industry_change_percentage").desc(),
                             F.col("industry"), F.col("year"))
    write_tsv(ordered, output or new_work_path(spark, "industry-report-tsv"))
    return report
