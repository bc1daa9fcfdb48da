"""Studies of price changes: index levels, blocks of stocks, ties and stocks without a result."""

from __future__ import annotations

import datetime as dt

import pytest

from stocklens.operators import returns as ops
from stocklens.plans import returns
from stocklens.schema import PRICE_COLUMNS
from stocklens.sources.tables import read_prices
from tests.oracle import duck, rows_of


@pytest.fixture
def closes(spark, small_dir):
    """Price rows with the given (ticker, day of January 2001, close)."""
    schema = read_prices(spark, small_dir).select(*PRICE_COLUMNS).schema

    def rows(*bars):
        return spark.createDataFrame([tuple({
            "ticker": ticker, "close": close, "date": day and dt.date(2001, 1, day),
            "received_at": dt.datetime(2001, 2, 1)}.get(c) for c in PRICE_COLUMNS)
            for ticker, day, close in bars], schema)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_industry_index(spark, data_root, folder):
    data_dir = str(data_root / folder)
    # Levels reach trillions, so they are compared by their ratio.
    expected = {r[:4]: r[4] for r in duck(data_dir).execute(returns.INDUSTRY_INDEX_SQL).fetchall()}
    got = {tuple(r)[:4]: r.index_value for r in returns.industry_index(spark, data_dir).collect()}
    assert got == pytest.approx(expected, rel=1e-9)


def test_blocks_lose_no_pair(spark, mid_dir, monkeypatch):
    prices = read_prices(spark, mid_dir)
    whole = rows_of(ops.correlated_stocks(prices, 12, 0.05).collect())
    monkeypatch.setattr(ops, "BLOCK", 4)
    assert rows_of(ops.correlated_stocks(prices, 12, 0.05).collect()) == whole
    assert len(whole) > 5
    assert ops.correlated_stocks(prices.limit(0)).collect() == []


def test_falls_with_ties(closes):
    falls = ops.deepest_falls(closes(
        ("A", 1, 10.0), ("A", 2, 10.0), ("A", 3, 5.0), ("A", 4, 5.0), ("A", 5, 10.0), ("A", 6, 11.0),
        ("RISES", 1, 1.0), ("RISES", 2, 2.0), ("ONE", 1, 1.0), ("LOST", 1, 4.0), ("LOST", 2, 1.0),
        ("LOST", 3, 0.0), ("LOST", 4, None), ("LOST", None, 9.0), ("LOST", 5, float("inf"))))
    day = {d: dt.date(2001, 1, d) for d in range(1, 7)}
    assert sorted(map(tuple, falls.collect())) == [
        ("A", -50.0, day[2], 10.0, day[3], 5.0, day[5]),
        ("LOST", -75.0, day[1], 4.0, day[2], 1.0, None)]
