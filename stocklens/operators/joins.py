"""Joins of the price feed to company listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import year_of
from stocklens.schema import STOCK_COLUMNS

def join_listings(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner equi-join on the exact ticker text.

    Prices without a listing vanish and a ticker listed k times yields k rows per price
    row, as every job downstream expects. Spark ships the listings to every task if their
    size in bytes allows it, and otherwise shuffles both sides and splits hot tickers.
    """
    return prices.join(listings, "ticker")


def to_stocks(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """The twelve-column stocks table: prices joined to listings plus a derived year."""
    joined = join_listings(prices.drop("adj_close", "received_at"), listings)
    return joined.withColumn("year", year_of(F.col("date"))).select(*STOCK_COLUMNS)
