"""Job one plans: yearly statistics per stock and their derived shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import yearly as ops
from stocklens.operators.annual import annual_summary as summarize
from stocklens.plans.inputs import load_stocks
from stocklens.sources.tables import read_listings, read_prices

# DuckDB reference for yearly_stock_stats over views price_history and company_listings.
STOCKS_SQL = """
stocks AS (
  SELECT p.ticker, p.open, p.close, p.low, p.high, p.volume, p.date,
         CAST(year(p.date) AS INTEGER) AS year, l.exchange, l.name, l.sector, l.industry
  FROM price_history p JOIN company_listings l ON p.ticker = l.ticker
)"""

ANNUAL_SUMMARY_SQL = "WITH" + STOCKS_SQL + """
SELECT ticker, year, first_close, last_close,
       CASE WHEN first_close <> 0 THEN (last_close - first_close) / first_close * 100 END
         AS percent_change,
       min_low, max_high, total_volume, avg_volume, n_rows
FROM (
  SELECT ticker, year,
         min({'d': date, 'c': close}) FILTER (WHERE date IS NOT NULL AND close IS NOT NULL).c
           AS first_close,
         max({'d': date, 'c': close}) FILTER (WHERE date IS NOT NULL AND close IS NOT NULL).c
           AS last_close,
         min(low) AS min_low, max(high) AS max_high,
         CAST(sum(volume) AS BIGINT) AS total_volume, avg(volume) AS avg_volume,
         count(*) AS n_rows
  FROM stocks WHERE year IS NOT NULL GROUP BY ticker, year
)
"""

YEARLY_STOCK_STATS_SQL = "WITH" + STOCKS_SQL + """
SELECT ticker, name, year,
       round(CASE WHEN first_close <> 0 THEN (last_close - first_close) / first_close * 100 END, 2)
         + 0.0 AS percent_change,
       min_price, max_price, round(avg_volume, 2) + 0.0 AS avg_volume
FROM (
  SELECT ticker, name, year,
         min({'d': date, 'c': close}) FILTER (WHERE date IS NOT NULL AND close IS NOT NULL).c
           AS first_close,
         max({'d': date, 'c': close}) FILTER (WHERE date IS NOT NULL AND close IS NOT NULL).c
           AS last_close,
         min(low) AS min_price, max(high) AS max_price, avg(volume) AS avg_volume
  FROM stocks WHERE year IS NOT NULL GROUP BY ticker, name, year
)
"""

RESTATED_YEARLY_STATS_SQL = """
WITH stocks AS (
  SELECT p.*, CAST(year(p.date) AS INTEGER) AS year, l.name,
         timezone('UTC', p.received_at) <= make_date(CAST(year(p.date) + 1 AS BIGINT), 1, 4) AS in_time
  FROM price_history p JOIN company_listings l ON p.ticker = l.ticker WHERE p.date IS NOT NULL
), stats AS (
  SELECT ticker, name, year, old,
         min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL).c AS a,
         max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL).c AS b,
         min(low) AS min_price, max(high) AS max_price, round(avg(volume), 2) AS avg_volume
  FROM stocks JOIN (VALUES (true), (false)) v(old) ON in_time OR NOT old
  GROUP BY ticker, name, year, old
), rounded AS (
  SELECT *, round(CASE WHEN a <> 0 THEN (b - a) / a * 100 END, 2) + 0.0 AS percent_change
  FROM stats
)
SELECT n.ticker, n.name, n.year, o.ticker IS NOT NULL AS reported,
       o.percent_change, n.percent_change, o.min_price, n.min_price,
       o.max_price, n.max_price, o.avg_volume, n.avg_volume
FROM (FROM rounded WHERE NOT old) n LEFT JOIN (FROM rounded WHERE old) o
  ON n.ticker = o.ticker AND n.name IS NOT DISTINCT FROM o.name AND n.year = o.year
WHERE o.ticker IS NULL OR n.percent_change IS DISTINCT FROM o.percent_change
   OR n.min_price IS DISTINCT FROM o.min_price OR n.max_price IS DISTINCT FROM o.max_price
   OR n.avg_volume IS DISTINCT FROM o.avg_volume
"""


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: closes, unrounded change, price range, volume and row count."""
    return summarize(load_stocks(spark, data_dir), keys=("ticker",))


def yearly_stock_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and year: percent change, lowest low, highest high and mean volume."""
    return ops.yearly_stock_stats(load_stocks(spark, data_dir))


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stock with its yearly statistics as a year-ordered array."""
    return ops.stock_history(yearly_stock_stats(spark, data_dir))


def change_by_year_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, a map from year to rounded percent change."""
    return ops.change_by_year_map(annual_summary(spark, data_dir))


def daily_with_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily stocks row annotated with its stock's yearly figures."""
    return ops.daily_with_year_stats(load_stocks(spark, data_dir))


def restated_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly statistics that late or revised price rows changed after they were reported."""
    return ops.restated_yearly_stats(read_prices(spark, data_dir), read_listings(spark, data_dir))
