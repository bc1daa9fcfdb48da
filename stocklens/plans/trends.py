"""Job three plans: stocks sharing trends over consecutive years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import clusters as cluster_ops
from stocklens.operators import trends as ops
from stocklens.operators.annual import annual_summary
from stocklens.plans.inputs import load_stocks
from stocklens.plans.yearly import STOCKS_SQL
from stocklens.session import checkpointed

# First year whose change takes part in trend matching, and the last start year of a run.
MIN_YEAR = 2000
MAX_START_YEAR = 2016

_CHANGES_SQL = STOCKS_SQL + """,
firsts AS (
  SELECT ticker, year,
         min({'d': date, 'c': close}) FILTER (WHERE date IS NOT NULL AND close IS NOT NULL).c AS f,
         max({'d': date, 'c': close}) FILTER (WHERE date IS NOT NULL AND close IS NOT NULL).c AS l
  FROM stocks WHERE year IS NOT NULL GROUP BY ticker, year
), c AS (
  SELECT ticker, year, round((l - f) / f * 100, 2) + 0.0 AS c
  FROM firsts WHERE f <> 0 AND year >= 2000
), runs AS (
  SELECT a.ticker, a.year AS start_year, a.c AS c0, b.c AS c1, d.c AS c2
  FROM c a JOIN c b ON b.ticker = a.ticker AND b.year = a.year + 1
           JOIN c d ON d.ticker = a.ticker AND d.year = a.year + 2
)"""

# DuckDB references over views price_history and company_listings.
CONSECUTIVE_YEAR_RUNS_SQL = "WITH" + _CHANGES_SQL + """
SELECT ticker, start_year, [c0, c1, c2] AS changes FROM runs WHERE start_year <= 2016
"""

TREND_GROUPS_SQL = "WITH" + _CHANGES_SQL + """
SELECT list_sort(list(ticker)) AS tickers, start_year, [c0, c1, c2] AS changes
FROM runs WHERE start_year <= 2016
GROUP BY start_year, c0, c1, c2 HAVING count(*) >= 2
"""

TREND_MATCHES_SQL = "WITH" + _CHANGES_SQL + """
SELECT list_concat([a.ticker], list_sort(list(b.ticker))) AS tickers, a.start_year,
       [a.c0, a.c1, a.c2] AS changes
FROM runs a
JOIN c b1 ON b1.year = a.start_year + 1 AND b1.c = a.c1 AND b1.ticker <> a.ticker
JOIN c b ON b.ticker = b1.ticker AND b.year = a.start_year + 2 AND b.c = a.c2
WHERE a.start_year <= 2016
GROUP BY a.ticker, a.start_year, a.c0, a.c1, a.c2
"""


def _changes(spark: SparkSession, data_dir: str, min_year: int | None = MIN_YEAR) -> DataFrame:
    summary = annual_summary(load_stocks(spark, data_dir), keys=("ticker",))
    return ops.rounded_changes(summary, min_year)


def consecutive_year_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every three-year run from 2000 with a defined rounded change in each year."""
    runs = ops.consecutive_runs(_changes(spark, data_dir), 3, MIN_YEAR, MAX_START_YEAR)
    return runs.select("ticker", "start_year", ops.run_changes(3).alias("changes"))


def trend_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stock and three-year run, the stocks equal to it in the run's last two years."""
    return ops.trend_matches(_changes(spark, data_dir), 3, MAX_START_YEAR)


def trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stocks sharing all three rounded changes of a run."""
    return ops.trend_groups(_changes(spark, data_dir), 3, MIN_YEAR, MAX_START_YEAR)


def longest_shared_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of three or more years in which two stocks' changes agree."""
    return ops.longest_shared_trends(_changes(spark, data_dir, min_year=None), 3)


def trend_peer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of stocks linked through any chain of shared three-year trends."""
    return ops.trend_peer_components(trend_groups(spark, data_dir))


def trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks clustered by their vectors of rounded yearly changes."""
    return cluster_ops.trend_clusters(_changes(spark, data_dir, min_year=None))


def trend_clusters_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trend cluster's size and mean yearly changes, to read the clusters by."""
    changes = checkpointed(_changes(spark, data_dir, min_year=None))
    return cluster_ops.cluster_profile(cluster_ops.trend_clusters(changes), changes)
