"""The benchmark workloads: each job on the stocks table enlarged with redrawn rows.

Every run is executed to completion into the work folder and its wall-clock time is
appended as a JSON line to ``<work folder>/timings.jsonl``; the returned DataFrame
reads the stored result, so nothing is computed twice.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import trends as trend_ops
from stocklens.operators.annual import annual_summary
from stocklens.operators.industry import industry_report
from stocklens.operators.sampling import number_rows, upsample
from stocklens.operators.yearly import yearly_stock_stats
from stocklens.plans.inputs import load_stocks
from stocklens.session import new_work_path, work_dir

SEED = 42


def _trend_matches(stocks: DataFrame) -> DataFrame:
    changes = trend_ops.rounded_changes(annual_summary(stocks, keys=("ticker",)), 2000)
    return trend_ops.trend_matches(changes, 3, 2016)


def record_timing(spark: SparkSession, record: dict) -> None:
    """Append one timing record to the work folder's timings file (local folders only)."""
    folder = work_dir(spark)
    if "://" in folder and not folder.startswith("file:"):
        print(json.dumps(record))
        return
    path = os.path.join(folder.removeprefix("file:"), "timings.jsonl")
    with open(path, "a", encoding="utf-8") as out:
        out.write(json.dumps(record) + "\n")


def timed_runs(spark: SparkSession, data_dir: str, name: str,
               job: Callable[[DataFrame], DataFrame], fractions: list[float]) -> DataFrame:
    """Run ``job`` on the stocks table enlarged by each fraction; return the first result."""
    stocks = number_rows(load_stocks(spark, data_dir))
    n_rows = stocks.count()
    first = None
    for fraction in fractions:
        output = new_work_path(spark, f"{name}-x{1 + fraction:g}")
        start = time.perf_counter()
        job(upsample(stocks, fraction, SEED, n_rows)).write.parquet(output)
        seconds = time.perf_counter() - start
        record_timing(spark, {"job": name, "extra_fraction": fraction, "seconds": seconds,
                              "data_dir": data_dir})
        first = first or output
    return spark.read.parquet(first)


def yearly_stats_upsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly statistics on the stocks table enlarged by half (and, timed, doubled)."""
    return timed_runs(spark, data_dir, "yearly_stats", yearly_stock_stats, [0.5, 1.0])


def industry_report_upsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry report on the doubled stocks table (and, timed, enlarged by half)."""
    return timed_runs(spark, data_dir, "industry_report", industry_report, [1.0, 0.5])


def trend_matches_upsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared three-year trends on the doubled stocks table, timed."""
    return timed_runs(spark, data_dir, "trend_matches", _trend_matches, [1.0])
