"""Studies of price changes over the price feed and the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import returns as ops
from stocklens.plans.quality import LATEST_DAILY_BARS_SQL
from stocklens.plans.yearly import ANNUAL_SUMMARY_SQL, annual_summary
from stocklens.sources.tables import read_listings, read_prices

# DuckDB references over views price_history and company_listings.
DAILY_CLOSES_SQL = f"""
bars AS (
  SELECT ticker, date, close FROM ({LATEST_DAILY_BARS_SQL})
  WHERE close > 0 AND close < CAST('Infinity' AS DOUBLE)
)"""

DEEPEST_FALLS_SQL = f"""
WITH {DAILY_CLOSES_SQL}, falls AS (
  SELECT t.ticker, (t.close - p.close) / p.close * 100 AS fall, p.date AS peak_date,
         p.close AS peak_close, t.date AS trough_date, t.close AS trough_close
  FROM bars t JOIN (
    SELECT a.ticker, a.date AS day, max({{'c': b.close, 'd': b.date}}) AS peak
    FROM bars a JOIN bars b ON a.ticker = b.ticker AND b.date < a.date GROUP BY a.ticker, a.date
  ) best ON best.ticker = t.ticker AND best.day = t.date
  JOIN bars p ON p.ticker = t.ticker AND p.date = best.peak.d
  WHERE t.close < p.close
  QUALIFY row_number() OVER (PARTITION BY t.ticker ORDER BY fall, t.date) = 1
)
SELECT *, (SELECT min(date) FROM bars b WHERE b.ticker = f.ticker AND b.date > f.trough_date
             AND b.close >= f.peak_close) AS recovered_date
FROM falls f
"""

INDUSTRY_INDEX_SQL = f"""
WITH {DAILY_CLOSES_SQL}, ratios AS (
  SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) AS ratio
  FROM bars
), days AS (
  SELECT sector, industry, date, count(*) AS n_stocks, avg(ratio) AS ratio
  FROM ratios JOIN (SELECT DISTINCT ticker, sector, industry FROM company_listings
                    WHERE sector <> '' AND industry <> '') USING (ticker)
  WHERE ratio IS NOT NULL GROUP BY ALL
)
SELECT sector, industry, date, n_stocks,
       100 * product(ratio) OVER (PARTITION BY sector, industry ORDER BY date)
FROM days
"""

MOMENTUM_REPORT_SQL = f"""
WITH changes AS (
  SELECT ticker, year, percent_change AS change FROM ({ANNUAL_SUMMARY_SQL})
  WHERE percent_change IS NOT NULL
), placed AS (
  SELECT a.year, a.change, b.change AS next_change, count(*) OVER (PARTITION BY a.year) AS n,
         row_number() OVER (PARTITION BY a.year ORDER BY a.change, a.ticker) - 1 AS position
  FROM changes a JOIN changes b ON a.ticker = b.ticker AND b.year = a.year + 1
)
SELECT year, 1 + 10 * position // n AS part, count(*), avg(change), avg(next_change)
FROM placed GROUP BY year, part
"""

CORRELATED_STOCKS_SQL = f"""
WITH {DAILY_CLOSES_SQL}, closes AS (
  SELECT ticker, year(date) * 12 + month(date) AS month, arg_max(close, date) AS close
  FROM bars GROUP BY ALL
), returns AS (
  SELECT a.ticker, a.month, a.close / b.close - 1 AS ret
  FROM closes a JOIN closes b ON a.ticker = b.ticker AND a.month = b.month + 1
)
SELECT a.ticker, b.ticker, count(*), corr(a.ret, b.ret)
FROM returns a JOIN returns b ON a.month = b.month AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker
HAVING count(*) >= 36 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
   AND corr(a.ret, b.ret) >= 0.9
"""


def deepest_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's deepest fall from an earlier high and when it recovered."""
    return ops.deepest_falls(read_prices(spark, data_dir))


def industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price index per industry that stocks entering or leaving don't move."""
    return ops.industry_index(read_prices(spark, data_dir), read_listings(spark, data_dir))


def momentum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean changes of ten groups of stocks, by their change in a year, in that year and the next."""
    return ops.momentum_report(annual_summary(spark, data_dir))


def correlated_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stocks whose monthly returns move together."""
    return ops.correlated_stocks(read_prices(spark, data_dir))
