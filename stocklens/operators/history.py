"""What the price feed knew at a past moment, breaks in trading, and stocks under two symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.time import utc_date
from stocklens.operators.cleaning import latest_daily_bars


def known_month_end_closes(prices: DataFrame) -> DataFrame:
    """Each stock's latest close as it was known at the end of every month.

    A row becomes known in the month of its trading day or its arrival, whichever is later.
    Each input task keeps one row per stock and such month, so what follows holds a few hundred
    rows per stock: the best row up to each month, repeated until a better one is known or the
    feed ends.
    """
    final = prices.select(F.trunc(utc_date(F.max("received_at")), "MM")).first()[0]
    known_from = F.trunc(F.greatest("date", utc_date(F.col("received_at"))), "MM")
    monthly = (
        prices.where("date IS NOT NULL AND close IS NOT NULL")
        .groupBy("ticker", known_from.alias("month"))
        .agg(F.max(F.struct("date", "received_at", "close")).alias("bar"))
        .where(F.col("month") <= F.lit(final))
    )
    by_month = Window.partitionBy("ticker").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(final))
    best = monthly.select("ticker", "month", until.alias("until"), F.max("bar").over(
        by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("bar"))
    every_month = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return best.select("ticker", "bar", every_month.alias("month")).select(
        F.last_day("month").alias("month_end"), "ticker", F.col("bar.date").alias("bar_date"),
        "bar.close", "bar.received_at")


def trading_gaps(prices: DataFrame, min_days: int = 30) -> DataFrame:
    """Breaks of more than ``min_days`` calendar days between neighbouring trading days of a
    stock, with the number of days on which the feed has prices of any stock meanwhile.

    Days on which a stock traded are those with a close. All days of the feed are numbered once,
    so the days inside a gap are the difference of two numbers.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    gaps = (
        prices.where("date IS NOT NULL AND close IS NOT NULL").select("ticker", "date").distinct()
        .select("ticker", F.col("date").alias("last_date"),
                F.lead("date").over(by_date).alias("next_date"))
        .withColumn("gap_days", F.date_diff("next_date", "last_date"))
        .where(F.col("gap_days") > min_days)
    )
    # One row per calendar day of the feed, however many prices it holds.
    days = prices.where("date IS NOT NULL").select("date").distinct().select(
        "date", F.row_number().over(Window.orderBy("date")).cast("long").alias("number"))
    first = days.select(F.col("date").alias("last_date"), F.col("number").alias("from_number"))
    last = days.select(F.col("date").alias("next_date"), F.col("number").alias("to_number"))
    return gaps.join(first, "last_date").join(last, "next_date").select(
        "ticker", "last_date", "next_date", "gap_days",
        (F.col("to_number") - F.col("from_number") - 1).alias("missed_days"))


def renamed_tickers(prices: DataFrame, min_days: int = 100, min_percent: int = 95) -> DataFrame:
    """Pairs of tickers whose latest bars share ``min_days`` days or more and have equal closes
    on at least ``min_percent`` of those.

    Such a pair has equal closes on a known number of days at least. Only closes that several
    tickers have on the same day can be among them, and only tickers with enough of these are
    paired. Shared days are then counted for the pairs that have enough equal ones.
    """
    min_equal = -(-min_days * min_percent // 100)
    bars = latest_daily_bars(prices).where("close IS NOT NULL").select("ticker", "date", "close")
    # -0.0 equals 0.0, also as part of a key.
    bars = bars.withColumn("close", F.col("close") + 0.0)
    alike = bars.withColumn("n", F.count("*").over(Window.partitionBy("date", "close"))).where("n > 1")
    often = alike.groupBy("ticker").count().where(F.col("count") >= min_equal).select("ticker")
    keys = alike.select("ticker", "date", "close").join(often, "ticker", "left_semi")
    a, b = (keys.withColumnRenamed("ticker", f"ticker_{side}") for side in "ab")
    equal = a.join(b, ["date", "close"]).where("ticker_a < ticker_b").groupBy(
        "ticker_a", "ticker_b").agg(F.count("*").alias("equal_days")).where(
        F.col("equal_days") >= min_equal)
    days_a, days_b = (bars.select(F.col("ticker").alias(f"ticker_{side}"), "date") for side in "ab")
    shared = equal.join(days_a, "ticker_a").join(days_b, ["ticker_b", "date"]).groupBy(
        "ticker_a", "ticker_b", "equal_days").agg(
        F.count("*").alias("shared_days"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    return shared.where((F.col("shared_days") >= min_days) & (
        100 * F.col("equal_days") >= min_percent * F.col("shared_days"))).select(
        "ticker_a", "ticker_b", "shared_days", "equal_days", "first_date", "last_date")
