"""The window-function forms equal the aggregate forms on the stored tables."""

from __future__ import annotations

import pytest

from stocklens.operators import windows
from stocklens.operators.annual import annual_summary
from stocklens.plans.inputs import load_stocks
from tests.oracle import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_forms_equal_aggregate(spark, data_root, folder):
    stocks = load_stocks(spark, str(data_root / folder)).where("year IS NOT NULL")
    keys = ["ticker", "year"]
    annotated = windows.with_period_stats(
        windows.with_last_close(windows.with_first_close(stocks, keys), keys), keys)
    collapsed = annotated.select(*keys, "first_close", "last_close", "min_low", "max_high",
                                 "avg_volume").distinct()
    expected = annual_summary(stocks, keys=("ticker",)).select(
        *keys, "first_close", "last_close", "min_low", "max_high", "avg_volume")
    assert rows_of(collapsed.collect()) == rows_of(expected.collect())


def test_query_views(spark, small_dir):
    stocks = load_stocks(spark, small_dir)
    got = windows.query_views(spark, "SELECT count(*) AS n FROM s", s=stocks).first().n
    assert got == stocks.count()
