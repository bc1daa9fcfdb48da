"""Studies of price changes: falls, industry indices, momentum and stocks that move together."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.cleaning import latest_daily_bars
from stocklens.session import stored

# Stocks compared at once: each task holds the returns of two such blocks.
BLOCK = 1024


def daily_closes(prices: DataFrame) -> DataFrame:
    """``(ticker, date, close)`` of the latest bars whose close is a finite number above 0."""
    return latest_daily_bars(prices.where("date IS NOT NULL")).where(
        (F.col("close") > 0) & (F.col("close") < float("inf"))).select("ticker", "date", "close")


def deepest_falls(prices: DataFrame) -> DataFrame:
    """Each stock's deepest fall from an earlier high, and the day on which it was made up for.

    Equal falls go to the earliest trough, equal highs to the latest one. Stocks that never fell
    have no row; ``recovered_date`` is null while the high has not been reached again.
    """
    stock = Window.partitionBy("ticker")
    before = stock.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    falls = daily_closes(prices).withColumn("peak", F.max(F.struct("close", "date")).over(before))
    size = (F.col("close") - F.col("peak.close")) / F.col("peak.close") * 100
    fall = F.when(F.col("close") < F.col("peak.close"), F.struct(
        size.alias("size"), F.col("date"), F.col("close"), F.col("peak")))
    deepest = falls.withColumn("fall", F.min(fall).over(stock)).where("fall IS NOT NULL")
    recovered = (F.col("date") > F.col("fall.date")) & (F.col("close") >= F.col("fall.peak.close"))
    return deepest.groupBy("ticker").agg(
        F.first("fall").alias("fall"), F.min(F.when(recovered, F.col("date"))).alias("recovered_date")
    ).select(
        "ticker", F.col("fall.size").alias("fall_percentage"),
        F.col("fall.peak.date").alias("peak_date"), F.col("fall.peak.close").alias("peak_close"),
        F.col("fall.date").alias("trough_date"), F.col("fall.close").alias("trough_close"),
        "recovered_date")


def industry_index(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Daily index per industry, 100 before its first day, chained from its stocks' mean ratios
    of a close to the one before.

    A stock that enters or leaves changes the mean of its days only, never the level. Repeated
    listings of a stock count once.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    ratios = daily_closes(prices).select(
        "ticker", "date", (F.col("close") / F.lag("close").over(by_date)).alias("ratio")
    ).where("ratio IS NOT NULL")
    members = listings.where("sector != '' AND industry != ''").select(
        "ticker", "sector", "industry").distinct()
    days = ratios.join(members, "ticker").groupBy("sector", "industry", "date").agg(
        F.count("*").alias("n_stocks"), F.avg("ratio").alias("ratio"))
    so_far = Window.partitionBy("sector", "industry").orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0)
    return days.select("sector", "industry", "date", "n_stocks",
                       (100 * F.product("ratio").over(so_far)).alias("index_value"))


def momentum_report(summary: DataFrame, groups: int = 10) -> DataFrame:
    """Whether winners win again: per year, stocks in equal groups by their change, with each
    group's mean change in that year and in the next. The last group holds the winners.

    ``summary`` has one row per ticker and year; only stocks with a change in both years count.
    """
    by_year = Window.partitionBy("ticker").orderBy("year")
    next_year = F.lead(F.struct("year", "percent_change")).over(by_year)
    both = summary.where("percent_change IS NOT NULL").select(
        "ticker", "year", "percent_change", next_year.alias("next")
    ).where("next.year = year + 1")
    year = Window.partitionBy("year")
    position = F.row_number().over(year.orderBy("percent_change", "ticker")) - 1
    placed = both.select("year", "percent_change", F.col("next.percent_change").alias("next_change"),
                         position.alias("position"), F.count("*").over(year).alias("n"))
    group = F.floor(F.lit(groups) * F.col("position") / F.col("n")).cast("int") + 1
    return placed.groupBy("year", group.alias("group")).agg(
        F.count("*").alias("n_stocks"), F.avg("percent_change").alias("mean_change"),
        F.avg("next_change").alias("mean_next_change"))


def monthly_returns(prices: DataFrame) -> DataFrame:
    """``(ticker, month, ret)``: the change of a stock's last close of a month against that of the
    calendar month before, as a share. Months are numbered through all years."""
    month = F.year("date") * 12 + F.month("date")
    closes = daily_closes(prices).groupBy("ticker", month.alias("month")).agg(
        F.max_by("close", "date").alias("close"))
    before = F.lag(F.struct("month", "close")).over(Window.partitionBy("ticker").orderBy("month"))
    return closes.withColumn("before", before).where("before.month = month - 1").select(
        "ticker", "month", (F.col("close") / F.col("before.close") - 1).alias("ret"))


def _correlations(min_months: int, min_correlation: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that finds the correlated pairs between two blocks of stocks, or inside one.

    Matrix products give the sums over the shared months of all pairs at once. They only rule out
    pairs that are clearly below the limit; the others are computed again from their returns.
    """
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        first = min(m[0] for m in rows["months"])
        width = max(m[-1] for m in rows["months"]) - first + 1
        values, known = np.zeros((len(rows), width)), np.zeros((len(rows), width))
        for i, (months, returns) in enumerate(zip(rows["months"], rows["returns"])):
            # Centred and scaled, so that the sums below keep their precision.
            centred = returns - np.median(returns)
            values[i, months - first] = centred / (np.abs(centred).max() or 1.0)
            known[i, months - first] = 1.0
        own = (rows["block"] == rows["block_a"]).to_numpy()
        same = own.all()
        a, b = np.flatnonzero(own), np.flatnonzero(own if same else ~own)
        x, y, in_x, in_y = values[a], values[b], known[a], known[b]
        n, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
        squares_x, squares_y = n * (x**2 @ in_y.T), n * (in_x @ (y**2).T)
        spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
        product = np.sqrt(np.clip(spread_x, 0, None) * np.clip(spread_y, 0, None))
        near = n * (x @ y.T) - sum_x * sum_y >= (min_correlation - 0.001) * product
        unsure = (spread_x <= 1e-6 * squares_x) | (spread_y <= 1e-6 * squares_y)
        likely = (n >= min_months) & (squares_x > 0) & (squares_y > 0) & (near | unsure)
        found = []
        tickers = rows["ticker"].to_numpy()
        for i, j in zip(*np.nonzero(np.triu(likely, 1) if same else likely)):
            shared = (in_x[i] > 0) & (in_y[j] > 0)
            u, v = x[i][shared], y[j][shared]
            if np.ptp(u) > 0 and np.ptp(v) > 0:
                u, v = u - u.mean(), v - v.mean()
                u, v = u / np.abs(u).max(), v / np.abs(v).max()
                correlation = u @ v / np.sqrt((u @ u) * (v @ v))
                if correlation >= min_correlation:
                    found.append((*sorted((tickers[a[i]], tickers[b[j]])), len(u), correlation))
        return pd.DataFrame(found, columns=["ticker_a", "ticker_b", "n_months", "correlation"])
    return pairs


def correlated_stocks(prices: DataFrame, min_months: int = 36,
                      min_correlation: float = 0.9) -> DataFrame:
    """Pairs of stocks whose monthly returns have a correlation of ``min_correlation`` or more
    over at least ``min_months`` shared months.

    Any two stocks may move together, so each is compared with all others, a block of stocks with
    another per task. What a task holds depends on the number of months, not of price rows, and
    only the pairs found leave it. A stock whose returns are all equal in the shared months has
    no correlation.
    """
    months = F.array_sort(F.collect_list(F.struct("month", "ret")))
    stocks = stored(
        monthly_returns(prices).groupBy("ticker").agg(months.alias("m")).where(
            F.size("m") >= min_months
        ).select("ticker", F.col("m.month").alias("months"), F.col("m.ret").alias("returns")),
        "monthly-returns")
    blocks = stocks.count() // BLOCK + 1
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks))
    sides = stocks.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    return sides.select(
        "ticker", "months", "returns", "block", F.least("block", "other").alias("block_a"),
        F.greatest("block", "other").alias("block_b")
    ).groupBy("block_a", "block_b").applyInPandas(
        _correlations(min_months, min_correlation),
        "ticker_a string, ticker_b string, n_months long, correlation double")
