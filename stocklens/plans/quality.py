"""Data-quality jobs over the raw feed and the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import cleaning
from stocklens.operators.industry import industry_report
from stocklens.operators.joins import to_stocks
from stocklens.operators.yearly import yearly_stock_stats
from stocklens.session import new_work_path
from stocklens.sources.tables import read_listings, read_prices

# DuckDB references over views price_history and company_listings.
DEDUPE_PRICE_ROWS_SQL = """
SELECT ticker, open, close, adj_close, low, high, volume, date,
       timezone('UTC', received_at) AS received_at, count(*) AS copies
FROM price_history
GROUP BY ALL
"""

LATEST_DAILY_BARS_SQL = """
SELECT ticker, open, close, adj_close, low, high, volume, date,
       timezone('UTC', received_at) AS received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
            ORDER BY received_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                     open DESC NULLS LAST, adj_close DESC NULLS LAST, low DESC NULLS LAST,
                     high DESC NULLS LAST) AS rn
  FROM price_history WHERE date IS NOT NULL
) WHERE rn = 1
"""

PRICE_QUALITY_ISSUES_SQL = """
SELECT p.ticker, p.open, p.close, p.adj_close, p.low, p.high, p.volume, p.date,
       timezone('UTC', p.received_at) AS received_at, r.reason
FROM price_history p
JOIN (VALUES ('null_date'), ('null_close'), ('zero_close'), ('null_low'), ('null_high'),
             ('null_volume')) r(reason)
  ON (r.reason = 'null_date' AND p.date IS NULL)
  OR (r.reason = 'null_close' AND p.close IS NULL)
  OR (r.reason = 'zero_close' AND p.close = 0)
  OR (r.reason = 'null_low' AND p.low IS NULL)
  OR (r.reason = 'null_high' AND p.high IS NULL)
  OR (r.reason = 'null_volume' AND p.volume IS NULL)
"""

UNLISTED_PRICE_TICKERS_SQL = """
SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM price_history
WHERE ticker NOT IN (SELECT ticker FROM company_listings)
GROUP BY ticker
"""

DUPLICATE_LISTINGS_SQL = """
SELECT ticker, count(*) AS n_rows, count(DISTINCT (ticker, exchange, name, sector, industry))
       AS n_distinct
FROM company_listings GROUP BY ticker HAVING count(*) >= 2
"""


def dedupe_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct price rows with the number of copies of each."""
    return cleaning.dedupe_price_rows(read_prices(spark, data_dir))


def latest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest received bar per stock and trading day."""
    return cleaning.latest_daily_bars(read_prices(spark, data_dir))


def price_quality_issues(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Price rows the yearly jobs cannot use, one row per failed check, written to a
    quarantine table."""
    output = output or new_work_path(spark, "price-quarantine")
    cleaning.price_quality_issues(read_prices(spark, data_dir)).write.mode(
        "overwrite").parquet(output)
    return spark.read.parquet(output)


def unlisted_price_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price tickers without an exactly matching listing."""
    return cleaning.unlisted_price_tickers(read_prices(spark, data_dir),
                                           read_listings(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers listed more than once."""
    return cleaning.duplicate_listings(read_listings(spark, data_dir))


def _latest_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = cleaning.latest_daily_bars(read_prices(spark, data_dir))
    return to_stocks(bars, read_listings(spark, data_dir))


def yearly_stats_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly statistics over one bar per stock and day, the latest received."""
    return yearly_stock_stats(_latest_stocks(spark, data_dir))


def industry_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry report over one bar per stock and day, the latest received."""
    return industry_report(_latest_stocks(spark, data_dir))
