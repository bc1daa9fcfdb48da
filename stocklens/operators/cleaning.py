"""Cleaning the raw price feed: repeated rows, re-sent bars and unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.schema import LISTING_COLUMNS, PRICE_COLUMNS


def dedupe_price_rows(prices: DataFrame) -> DataFrame:
    """One row per distinct price row (all nine columns, nulls equal) with its copy count."""
    return prices.groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def latest_daily_bars(prices: DataFrame) -> DataFrame:
    """The most recently received bar per ``(ticker, date)``; null dates are dropped.

    Among bars received at the same instant the largest close wins, then the largest
    volume (nulls lowest). A single max over a struct ordered that way lets each input
    task collapse a bar re-sent many times before anything is shuffled.
    """
    rest = [c for c in PRICE_COLUMNS if c not in ("ticker", "date", "received_at", "close",
                                                   "volume")]
    order = F.struct("received_at", "close", "volume", *rest)
    latest = (
        prices.where(F.col("date").isNotNull())
        .groupBy("ticker", "date").agg(F.max(order).alias("bar"))
    )
    return latest.select(*[F.col(c) if c in ("ticker", "date") else F.col(f"bar.{c}")
                           for c in PRICE_COLUMNS])


def one_row_per_day(prices: DataFrame) -> DataFrame:
    """The latest bar per stock and day, with tickers in upper case without spaces around them.

    The adjusted close is emptied: the stocks table lacks it, so it must not decide between bars.
    """
    return latest_daily_bars(prices.withColumns({
        "ticker": F.upper(F.trim("ticker")), "adj_close": F.lit(None).cast("double")}))


def one_listing_per_ticker(listings: DataFrame) -> DataFrame:
    """One listing per ticker, with ticker, sector and industry in upper case without spaces
    around them and empty sectors and industries as null.

    The first one by name, exchange, sector and industry stays; nulls come last.
    """
    clean = {name: F.upper(F.trim(name)) for name in ("ticker", "sector", "industry")}
    for name in ("sector", "industry"):
        clean[name] = F.nullif(clean[name], F.lit(""))
    names = ["name", "exchange", "sector", "industry"]
    order = F.struct(*(part for name in names for part in (
        F.col(name).isNull().alias(f"no_{name}"), F.col(name))))
    first = listings.withColumns(clean).groupBy("ticker").agg(F.min(order).alias("listing"))
    return first.select("ticker", *(f"listing.{name}" for name in names))


def quality_checks() -> list[tuple[str, Column]]:
    """Checks a price row must pass to be usable by the yearly jobs, with their reasons."""
    return [
        ("null_date", F.col("date").isNull()),
        ("null_close", F.col("close").isNull()),
        ("zero_close", F.col("close") == 0),
        ("null_low", F.col("low").isNull()),
        ("null_high", F.col("high").isNull()),
        ("null_volume", F.col("volume").isNull()),
    ]


def price_quality_issues(prices: DataFrame) -> DataFrame:
    """One row per price row and failed check, with the check's reason."""
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(reason)) for reason, cond in quality_checks()]),
        lambda r: r.isNotNull(),
    )
    return prices.select(*PRICE_COLUMNS, F.explode(reasons).alias("reason"))


def unlisted_price_tickers(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Price tickers that match no listing exactly, with row count and date range.

    Prices are first reduced to one row per ticker, so the anti-join only sees
    tickers.
    """
    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = listings.select("ticker").distinct()
    return per_ticker.join(listed, "ticker", "left_anti")


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Tickers with two or more listing rows, counting all rows and distinct rows."""
    distinct_rows = listings.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    return (
        distinct_rows.groupBy("ticker")
        .agg(F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
    )
