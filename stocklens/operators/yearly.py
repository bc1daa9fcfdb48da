"""Job one: yearly statistics per stock, and the shapes derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import percent_change, round2, year_of
from stocklens.functions.time import micros_at_midnight
from stocklens.operators.annual import annual_summary, first_close, last_close


def yearly_stock_stats(stocks: DataFrame) -> DataFrame:
    """Per ``(ticker, name, year)``: rounded percent change from first to last close,
    lowest low, highest high and rounded mean daily volume.

    The baseline is the first close of the same year; a one-row year gives 0 and a
    first close of 0 gives null.
    """
    summary = annual_summary(stocks, keys=("ticker", "name"))
    return summary.select(
        "ticker", "name", "year",
        round2(F.col("percent_change")).alias("percent_change"),
        F.col("min_low").alias("min_price"),
        F.col("max_high").alias("max_price"),
        round2(F.col("avg_volume")).alias("avg_volume"),
    )


def stock_history(yearly_stats: DataFrame) -> DataFrame:
    """One row per ``(ticker, name)`` with its yearly statistics as a year-ordered array.

    Only yearly rows are collected, so an array holds at most one element per year.
    """
    element = F.struct("year", "percent_change", "min_price", "max_price", "avg_volume")
    return (
        yearly_stats.groupBy("ticker", "name")
        .agg(F.sort_array(F.collect_list(element)).alias("years"))
    )


def change_by_year_map(summary: DataFrame) -> DataFrame:
    """Per ticker, a map from year to rounded percent change; null changes are absent.

    ``summary`` is :func:`annual_summary` keyed by ticker alone.
    """
    defined = summary.where(F.col("percent_change").isNotNull())
    entry = F.struct(F.col("year"), round2(F.col("percent_change")))
    return defined.groupBy("ticker").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("changes")
    )


def daily_with_year_stats(stocks: DataFrame) -> DataFrame:
    """Every dated stocks row plus its ``(ticker, name, year)`` group's first and last
    close, price range and unrounded mean volume.

    Computed as an aggregate joined back to the daily rows rather than as window
    functions: the aggregate combines partially before its shuffle, and the join lets
    adaptive execution split a hot ticker's partition, which a window cannot.
    """
    keys = ["ticker", "name", "year"]
    stats = annual_summary(stocks, keys=("ticker", "name")).select(
        *keys, "first_close", "last_close", "min_low", "max_high", "avg_volume")
    dated = stocks.where(F.col("date").isNotNull())
    # Null-safe key match: a listing without a name still finds its group.
    cond = [dated[k].eqNullSafe(stats[k]) for k in keys]
    joined = dated.join(stats, cond, "inner")
    return joined.select(
        *[dated[c] for c in dated.columns],
        "first_close", "last_close", "min_low", "max_high", "avg_volume",
    )


STATS = ["percent_change", "min_price", "max_price", "avg_volume"]


def restated_yearly_stats(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """The yearly statistics that changed after the year was reported, with both versions.

    A year is reported at 00:00 UTC on 4 January of the next year from the price rows received
    until then. Both versions come out of one aggregation of the prices, before the join to the
    listings: a stock's figures are the same under each of its names.
    """
    fields = ["close", "low", "high", "volume"]
    report = micros_at_midnight(F.make_date(F.col("year") + 1, F.lit(1), F.lit(4)))
    in_time = F.unix_micros("received_at") <= report
    rows = prices.withColumn("year", year_of(F.col("date"))).where("year IS NOT NULL").select(
        "ticker", "year", "date", *fields, in_time.alias("in_time"),
        *(F.when(in_time, F.col(c)).alias(f"old_{c}") for c in fields))

    def stats(old: str) -> list[Column]:
        change = percent_change(first_close(f"{old}close"), last_close(f"{old}close"))
        return [round2(change).alias(f"{old}percent_change"),
                F.min(f"{old}low").alias(f"{old}min_price"),
                F.max(f"{old}high").alias(f"{old}max_price"),
                round2(F.avg(f"{old}volume")).alias(f"{old}avg_volume")]

    changed = ~F.col("reported")
    for name in STATS:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"old_{name}"))
    both = rows.groupBy("ticker", "year").agg(
        F.bool_or("in_time").alias("reported"), *stats(""), *stats("old_")).where(changed)
    names = listings.select("ticker", "name").distinct()
    return both.join(names, "ticker").select(
        "ticker", "name", "year", "reported", *(c for n in STATS for c in (f"old_{n}", n)))
