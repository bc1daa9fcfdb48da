"""Jobs over the history of the price feed: past knowledge, breaks in trading, double symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import history as ops
from stocklens.plans.quality import LATEST_DAILY_BARS_SQL
from stocklens.sources.tables import read_prices

# DuckDB references over view price_history.
KNOWN_MONTH_END_CLOSES_SQL = """
WITH rows AS (
  SELECT ticker, date, close, timezone('UTC', received_at) AS received_at FROM price_history
), months AS (
  SELECT last_day(CAST(month AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(received_at)), max(received_at),
                                      INTERVAL 1 MONTH)) AS month FROM rows)
)
SELECT month_end, ticker, max({'d': date, 'r': received_at, 'c': close}).d,
       max({'d': date, 'r': received_at, 'c': close}).c,
       max({'d': date, 'r': received_at, 'c': close}).r
FROM months JOIN rows ON date <= month_end AND CAST(received_at AS DATE) <= month_end
WHERE close IS NOT NULL
GROUP BY month_end, ticker
"""

TRADING_GAPS_SQL = """
WITH days AS (
  SELECT ticker, date AS last_date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
  FROM (SELECT DISTINCT ticker, date FROM price_history
        WHERE date IS NOT NULL AND close IS NOT NULL)
)
SELECT ticker, last_date, next_date, next_date - last_date AS gap_days,
       (SELECT count(DISTINCT date) FROM price_history WHERE date > last_date AND date < next_date)
         AS missed_days
FROM days WHERE next_date - last_date > 30
"""

RENAMED_TICKERS_SQL = f"""
WITH bars AS (FROM ({LATEST_DAILY_BARS_SQL}) WHERE close IS NOT NULL)
SELECT a.ticker, b.ticker, count(*) AS shared_days,
       count(*) FILTER (WHERE a.close = b.close) AS equal_days, min(a.date), max(a.date)
FROM bars a JOIN bars b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker
HAVING count(*) >= 100 AND 100 * count(*) FILTER (WHERE a.close = b.close) >= 95 * count(*)
"""


def known_month_end_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's latest close as known at every month's end, for studies of the past."""
    return ops.known_month_end_closes(read_prices(spark, data_dir))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks of more than 30 days in a stock's trading."""
    return ops.trading_gaps(read_prices(spark, data_dir))


def renamed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of symbols under which the feed delivers the same company's prices."""
    return ops.renamed_tickers(read_prices(spark, data_dir))
