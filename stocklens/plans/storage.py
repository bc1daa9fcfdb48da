"""Preparing and storing the stocks table: delimited export, enlarged copies, yearly folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators.annual import annual_summary
from stocklens.operators.cleaning import one_listing_per_ticker, one_row_per_day
from stocklens.operators.joins import to_stocks
from stocklens.operators.sampling import number_rows, upsample
from stocklens.plans.inputs import load_stocks
from stocklens.schema import STOCK_COLUMNS, STOCKS_SCHEMA
from stocklens.session import new_work_path
from stocklens.sources.catalog import write_bucketed_table
from stocklens.sources.sinks import read_delimited, write_delimited, write_partitioned
from stocklens.sources.stock_files import read_lines_validated
from stocklens.sources.tables import read_listings, read_prices, read_stock_lines
from stocklens.streaming.tables import BatchAppendTable

BY_TICKER_TABLE = "stocks_by_ticker"

# DuckDB reference for repair_stocks over views price_history and company_listings.
REPAIRED_STOCKS_SQL = """
WITH prices AS (
  SELECT * REPLACE (upper(trim(ticker)) AS ticker) FROM price_history WHERE date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY upper(trim(price_history.ticker)), date
    ORDER BY received_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
             low DESC NULLS LAST, high DESC NULLS LAST) = 1
), clean AS (
  SELECT upper(trim(ticker)) AS ticker, exchange, name, nullif(upper(trim(sector)), '') AS sector,
         nullif(upper(trim(industry)), '') AS industry
  FROM company_listings
), listings AS (
  FROM clean QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY name NULLS LAST, exchange NULLS LAST, sector NULLS LAST,
                                 industry NULLS LAST) = 1
)
SELECT ticker, open, close, low, high, volume, date, CAST(year(date) AS INTEGER), exchange, name,
       sector, industry
FROM prices JOIN listings USING (ticker)
"""


def prepare_stocks(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Join prices to listings into the twelve-column stocks table and write it as
    delimited text with a header, ordered by ticker and date; returns the rows read back."""
    output = output or new_work_path(spark, "stocks")
    stocks = load_stocks(spark, data_dir)
    write_delimited(stocks.orderBy("ticker", "date"), output)
    return read_delimited(spark, output, STOCKS_SCHEMA)


def repair_stocks(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write a stocks table with one bar per stock and day and one listing per stock, in place of
    an earlier one, so that reports neither count twice nor split industries by spelling."""
    output = output or new_work_path(spark, "stocks-repaired")
    to_stocks(one_row_per_day(read_prices(spark, data_dir)),
              one_listing_per_ticker(read_listings(spark, data_dir))
              ).write.mode("overwrite").parquet(output)
    return spark.read.schema(STOCKS_SCHEMA).parquet(output)


def export_stocks_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the stocks table as delimited text and read it back with its twelve types."""
    output = output or new_work_path(spark, "stocks-export")
    write_delimited(load_stocks(spark, data_dir), output)
    return read_delimited(spark, output, STOCKS_SCHEMA)


def write_stocks_by_year(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Store the stocks table with one folder per year and read it back in full."""
    output = output or new_work_path(spark, "stocks-by-year")
    write_partitioned(load_stocks(spark, data_dir), output, "year")
    return read_stocks_by_year(spark, output)


def read_stocks_by_year(spark: SparkSession, location: str, years: list[int] | None = None):
    """Read the year-partitioned stocks table; a year filter prunes to those folders."""
    df = spark.read.parquet(location)
    if years is not None:
        df = df.where(F.col("year").isin(years))
    return df.select(*STOCKS_SCHEMA.fieldNames())


def upsample_stocks(spark: SparkSession, data_dir: str, output: str | None = None,
                    seed: int = 42) -> DataFrame:
    """Enlarge the stocks table by half and, separately, double it with rows redrawn at
    random with replacement. Both are written as delimited text, which is 3.5 times that of the
    stocks table and so is compressed by gzip. Returns the first."""
    output = output or new_work_path(spark, "stocks-upsampled")
    stocks = number_rows(load_stocks(spark, data_dir))
    n_rows = stocks.count()
    for fraction, name in [(0.5, "x1.5"), (1.0, "x2")]:
        write_delimited(upsample(stocks, fraction, seed, n_rows), f"{output}/{name}",
                        compression="gzip")
    return read_delimited(spark, f"{output}/x1.5", STOCKS_SCHEMA)


def stocks_by_ticker_table(spark: SparkSession, data_dir: str, name: str = BY_TICKER_TABLE,
                           location: str | None = None) -> DataFrame:
    """Store the stocks table in the catalog, bucketed by ticker, and return the annual summary
    computed from it. Such summaries and joins by ticker read whole buckets without a shuffle."""
    write_bucketed_table(load_stocks(spark, data_dir), name, "ticker", ["ticker", "date"],
                         location or new_work_path(spark, name))
    return annual_summary(spark.table(name))


def add_missing_days(stored: BatchAppendTable, candidates: DataFrame) -> None:
    """Append the candidates whose ticker and date the stored stocks table lacks.

    The rows count only once the append is committed. A run that was stopped before leaves the
    table as it was, and the next one replaces what it had written.
    """
    spark = candidates.sparkSession
    # The many bars of one day are merged before they are shuffled.
    present = stored.read(spark).select("ticker", "date").distinct()
    missing = candidates.where("ticker IS NOT NULL").join(present, ["ticker", "date"], "left_anti")
    stored.append(missing.select(*STOCK_COLUMNS), stored.last_batch(spark) + 1)


def backfill_stocks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fill the missing days of the stored stocks table from the stock files.

    The table under ``root`` is made from prices and listings if there is none yet. Days that it
    has stay as they are, so a second run adds nothing. Returns the whole table.
    """
    stored = BatchAppendTable(root or new_work_path(spark, "stocks-table"))
    if stored.last_batch(spark) < 0:
        stored.append(load_stocks(spark, data_dir), 0)
    add_missing_days(stored, read_lines_validated(read_stock_lines(spark, data_dir)))
    return stored.read(spark)
