"""Plan checks: the pipelines stay in the JVM, never pair rows blindly, and prune the scan."""

from __future__ import annotations

import pytest

from stocklens.plans import approx, yearly

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas"]


def test_yearly_scan_reads_only_needed_columns(spark, small_dir):
    text = yearly.yearly_stock_stats(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "received_at" not in text and "adj_close" not in text
    assert "PushedFilters: [IsNotNull(date), IsNotNull(ticker)]" in text
