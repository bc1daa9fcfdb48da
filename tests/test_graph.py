"""Connected components on chains, loops and separate families."""

from __future__ import annotations

import random

from stocklens.operators.graph import connected_components


def test_long_chain_is_one_component(spark):
    order = list(range(600))
    random.Random(7).shuffle(order)
    edges = list(zip(order, order[1:])) + [(1000, 1000), (2000, 1999)]
    found = {r.node: (r.component, r.size) for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert all(found[n] == (0, 600) for n in order)
    assert found[1000] == (1000, 1) and found[2000] == found[1999] == (1999, 2)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
