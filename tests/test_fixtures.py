"""Hand-sized fixtures with known answers for the three jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from stocklens.operators import trends
from stocklens.operators.annual import annual_summary
from stocklens.operators.yearly import stock_history, yearly_stock_stats
from stocklens.schema import STOCKS_SCHEMA

D = dt.date

# Made-up daily rows: out-of-order dates, a quoted comma in a name, a volume total past
# 32 bits, a tie for best gain, a one-day year and a missing sector.
DAILY = [
    ("AAA", 11.0, 12.0, 11.0, 13.0, 300, D(2010, 12, 31), "ALPHA, INC.", "TECH", "SOFTWARE"),
    ("AAA", 10.0, 10.0, 9.0, 11.0, 100, D(2010, 1, 4), "ALPHA, INC.", "TECH", "SOFTWARE"),
    ("AAA", 10.0, 11.0, 8.0, 14.0, 201, D(2010, 6, 30), "ALPHA, INC.", "TECH", "SOFTWARE"),
    ("BBB", 20.0, 20.0, 19.0, 21.0, 2_000_000_000, D(2010, 1, 4), "BETA", "TECH", "SOFTWARE"),
    ("BBB", 29.0, 30.0, 28.0, 31.0, 2_000_000_000, D(2010, 12, 31), "BETA", "TECH", "SOFTWARE"),
    ("CCC", 4.0, 4.0, 4.0, 4.0, 10, D(2010, 3, 1), "GAMMA", "TECH", "SOFTWARE"),
    ("CCC", 6.0, 6.0, 6.0, 6.0, 10, D(2010, 11, 1), "GAMMA", "TECH", "SOFTWARE"),
    ("DDD", 5.0, 5.0, 5.0, 5.0, 7, D(2010, 5, 5), "DELTA", "ENERGY", "OIL"),
    ("EEE", 8.0, 8.0, 7.0, 9.0, 50, D(2010, 1, 4), "EPSILON", None, ""),
    ("EEE", 6.0, 6.0, 5.0, 7.0, 70, D(2010, 12, 31), "EPSILON", None, ""),
]


def stocks_of(spark, rows):
    full = [(t, o, c, lo, hi, v, d, d.year if d else None, "NYSE", n, s, i)
            for t, o, c, lo, hi, v, d, n, s, i in rows]
    return spark.createDataFrame(full, STOCKS_SCHEMA)


def test_yearly_stock_stats(spark):
    got = {r.ticker: r for r in yearly_stock_stats(stocks_of(spark, DAILY)).collect()}
    assert (got["AAA"].name, got["AAA"].percent_change, got["AAA"].min_price,
            got["AAA"].max_price, got["AAA"].avg_volume) == ("ALPHA, INC.", 20.0, 8.0, 14.0, 200.33)
    assert got["BBB"].percent_change == 50.0 and got["BBB"].avg_volume == 2e9
    assert got["CCC"].percent_change == 50.0
    assert got["DDD"].percent_change == 0.0
    assert got["EEE"].percent_change == -25.0 and got["EEE"].avg_volume == 60.0


def test_stock_history_orders_years(spark):
    rows = DAILY + [("AAA", 1.0, 2.0, 1.0, 2.0, 1, D(2009, 2, 2), "ALPHA, INC.", "TECH", "SOFTWARE")]
    hist = {r.ticker: r for r in stock_history(yearly_stock_stats(stocks_of(spark, rows))).collect()}
    assert [y.year for y in hist["AAA"].years] == [2009, 2010]


def yearly_rows(spec):
    """Each ``year:change`` becomes closes 100 on 2 January and 100 + change on 30 December."""
    rows = []
    for ticker, changes in spec.items():
        for year, change in changes.items():
            for d, close in ((D(year, 1, 2), 100.0), (D(year, 12, 30), 100.0 + change)):
                rows.append((ticker, close, close, close, close, 1, d, ticker, "S", "I"))
    return rows


TRENDS = {
    "P": {2001: 10, 2002: 20, 2003: 30, 2004: 40},
    "Q": {2001: 10, 2002: 20, 2003: 30, 2004: 99},
    "R": {2001: -5, 2002: 20, 2003: 30},
    "S": {2002: 20, 2003: 30},
    "T": {2001: 10, 2003: 30, 2004: 40},
    "U": {1999: 1, 2000: 2, 2001: 3},
    "V": {1999: 1, 2000: 2, 2001: 3},
    "W": {2017: 7, 2018: 8, 2019: 9},
    "X": {2017: 7, 2018: 8, 2019: 9},
}


def _changes(spark):
    stocks = stocks_of(spark, yearly_rows(TRENDS))
    return trends.rounded_changes(annual_summary(stocks, ("ticker",)), 2000)


def test_trend_matches(spark):
    got = sorted((tuple(r.tickers), r.start_year, tuple(r.changes))
                 for r in trends.trend_matches(_changes(spark)).collect())
    assert got == [
        (("P", "Q", "R", "S"), 2001, (10.0, 20.0, 30.0)),
        (("P", "T"), 2002, (20.0, 30.0, 40.0)),
        (("Q", "P", "R", "S"), 2001, (10.0, 20.0, 30.0)),
        (("R", "P", "Q", "S"), 2001, (-5.0, 20.0, 30.0)),
    ]


def test_trend_groups(spark):
    got = [(tuple(r.tickers), r.start_year, tuple(r.changes))
           for r in trends.trend_groups(_changes(spark)).collect()]
    assert got == [(("P", "Q"), 2001, (10.0, 20.0, 30.0))]


def test_longest_shared_trends(spark):
    spec = {"A": {y: y - 2000 for y in range(2001, 2008)},
            "B": {**{y: y - 2000 for y in range(2001, 2008)}, 2004: 99},
            "C": {y: y - 2000 for y in range(2001, 2005)}}
    stocks = stocks_of(spark, yearly_rows(spec))
    changes = trends.rounded_changes(annual_summary(stocks, ("ticker",)), None)
    got = sorted((r.ticker_a, r.ticker_b, r.start_year, r.end_year, tuple(r.changes))
                 for r in trends.longest_shared_trends(changes).collect())
    assert got == [
        ("A", "B", 2001, 2003, (1.0, 2.0, 3.0)),
        ("A", "B", 2005, 2007, (5.0, 6.0, 7.0)),
        ("A", "C", 2001, 2004, (1.0, 2.0, 3.0, 4.0)),
        ("B", "C", 2001, 2003, (1.0, 2.0, 3.0)),
    ]
