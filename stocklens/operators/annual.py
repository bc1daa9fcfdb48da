"""The shared per-stock, per-year aggregate that every yearly job starts from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import percent_change


def _dated_close(close: Column, date: Column) -> Column:
    """``(date, close)`` as an orderable struct, null when either part is null."""
    return F.when(close.isNotNull() & date.isNotNull(),
                  F.struct(date.alias("d"), close.alias("c")))


def first_close(close: str = "close", date: str = "date") -> Column:
    """Aggregate: the close of the smallest ``(date, close)`` among rows with both set.

    Ordering by the pair makes the result independent of arrival order when a day has
    several closes (re-sent or revised bars): the lower close of the first day wins.
    """
    return F.min(_dated_close(F.col(close), F.col(date))).getField("c")


def last_close(close: str = "close", date: str = "date") -> Column:
    """Aggregate: the close of the largest ``(date, close)`` among rows with both set."""
    return F.max(_dated_close(F.col(close), F.col(date))).getField("c")


def annual_summary(stocks: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """One row per ``(*keys, year)`` with a non-null year.

    Columns: first_close, last_close, percent_change (unrounded), min_low, max_high,
    total_volume, avg_volume and n_rows (all rows of the group, repeats included).
    A single aggregation with map-side partial aggregates: a ticker holding a large
    share of the rows is combined inside each input task before any shuffle.
    """
    grouped = (
        stocks.where(F.col("year").isNotNull())
        .groupBy(*keys, "year")
        .agg(
            first_close().alias("first_close"),
            last_close().alias("last_close"),
            F.min("low").alias("min_low"),
            F.max("high").alias("max_high"),
            F.sum("volume").alias("total_volume"),
            F.avg("volume").alias("avg_volume"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return grouped.select(
        *keys, "year", "first_close", "last_close",
        percent_change(F.col("first_close"), F.col("last_close")).alias("percent_change"),
        "min_low", "max_high", "total_volume", "avg_volume", "n_rows",
    )
