"""The three jobs end to end over the delimited stock files: validate, compute, write."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import industry as industry_ops
from stocklens.operators import trends as trend_ops
from stocklens.operators import yearly as yearly_ops
from stocklens.operators.annual import annual_summary
from stocklens.operators.reports import (
    industry_report_line, stats_report_line, trend_report_line,
)
from stocklens.session import checkpointed, new_work_path
from stocklens.sources import stock_files
from stocklens.sources.sinks import preview, write_lines
from stocklens.sources.tables import read_stock_lines

MIN_YEAR = 2000
MAX_START_YEAR = 2016

# The fields of a stock line that each report computes with.
REPORT_FIELDS = {
    "stats": ["close", "low", "high", "volume", "date", "year"],
    "industry": ["close", "volume", "date", "year"],
    "trend": ["close", "date", "year"],
}


def valid_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the stock files' valid lines; headers and bad lines are dropped."""
    return stock_files.read_lines_validated(read_stock_lines(spark, data_dir))


def run_stock_stats(stocks: DataFrame, output: str) -> DataFrame:
    """Yearly statistics written as tab-separated report lines ordered by ticker and year."""
    stats = checkpointed(yearly_ops.yearly_stock_stats(stocks))
    write_lines(stats.orderBy("ticker", "year", "name").select(stats_report_line()), output)
    return stats


def run_industry_report(stocks: DataFrame, output: str, weighted: bool = False,
                        sector_descending: bool = False) -> DataFrame:
    """Industry report lines ordered by sector, then industry change descending."""
    report = checkpointed(industry_ops.industry_report(stocks, weighted=weighted))
    write_lines(industry_ops.order_industries(report, sector_descending).select(
        industry_report_line()), output)
    return report


def run_trends(stocks: DataFrame, output: str, tabbed: bool = False) -> DataFrame:
    """Trend lines, one per match; refuses to replace an existing output folder."""
    changes = trend_ops.rounded_changes(annual_summary(stocks, keys=("ticker",)), MIN_YEAR)
    matches = checkpointed(trend_ops.trend_matches(changes, 3, MAX_START_YEAR))
    write_lines(matches.select(trend_report_line(tabbed)), output, mode="error")
    return matches


def stock_stats_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Job one: validate the stock files and write yearly statistics per stock."""
    return run_stock_stats(valid_stock_rows(spark, data_dir),
                           output or new_work_path(spark, "stock-stats"))


def industry_report_job(spark: SparkSession, data_dir: str,
                        output: str | None = None) -> DataFrame:
    """Job two: validate the stock files and write the yearly industry report."""
    return run_industry_report(valid_stock_rows(spark, data_dir),
                               output or new_work_path(spark, "industry-report"))


def trend_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Job three: validate the stock files and write stocks sharing three-year trends."""
    return run_trends(valid_stock_rows(spark, data_dir), output or new_work_path(spark, "trends"))


def all_reports_job(spark: SparkSession, data_dir: str, output: str | None = None,
                    preview_lines: int = 5) -> DataFrame:
    """All three jobs over the stock files, each with every line that it can use.

    A bad field only costs a line the reports that need it. The lines are parsed once and
    stored; each report is then written to its own folder under ``output`` and its first lines
    are shown. Returns ``(report, line)`` of all reports.
    """
    output = output or new_work_path(spark, "reports")
    rows = checkpointed(stock_files.read_lines_for(read_stock_lines(spark, data_dir), REPORT_FIELDS))
    reports = {
        "stats": run_stock_stats(rows.where("for_stats"), f"{output}/stats").select(
            stats_report_line()),
        "industry": run_industry_report(
            rows.where("for_industry"), f"{output}/industry", sector_descending=True).select(
            industry_report_line()),
        "trend": run_trends(rows.where("for_trend"), f"{output}/trend", tabbed=True).select(
            trend_report_line(tabbed=True)),
    }
    for name in reports:
        preview(spark.read.text(f"{output}/{name}"), preview_lines)
    return reduce(DataFrame.unionByName, (
        lines.select(F.lit(name).alias("report"), "line") for name, lines in reports.items()))
