"""Values at the edges: delimited text that survives, parser limits, late arrivals."""

from __future__ import annotations

import datetime as dt

from stocklens.operators.clusters import cluster_profile, trend_clusters
from stocklens.plans.incremental import YearlyStatsStore
from stocklens.schema import LISTING_COLUMNS, PRICE_SCHEMA
from stocklens.sources.sinks import read_delimited, write_delimited
from stocklens.sources.stock_files import quarantine_lines, read_lines_validated


def test_any_text_survives_delimited_files(spark, tmp_path):
    texts = [" TECH ", "\\N", "a\nb\r\nc", "", None, 'x "y", z', "\\n \\s \\", "\t"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_delimited(df, str(tmp_path / "out"))
    back = read_delimited(spark, str(tmp_path / "out"), df.schema)
    assert {r.i: r.t for r in back.collect()} == dict(enumerate(texts))


def test_parser_rejects_infinite_prices_and_long_bad_lines(spark):
    good = "A,1,2,1,2,5,2004-05-24,2004,X,N,S,I"
    lines = [good, good.replace("1,2,1", "1,1e400,1"), "," * 50_000]
    df = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(lines)],
                               "path string, line_no long, line string")
    assert [r.line_no for r in read_lines_validated(df).collect()] == [0]
    assert {r.line_no: r.reason for r in quarantine_lines(df).collect()} == {
        1: "close", 2: "field_count"}
    plan = read_lines_validated(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 2


def test_row_arriving_later_with_the_same_instant_counts_once(spark, tmp_path):
    at = dt.datetime(2010, 1, 5, tzinfo=dt.timezone.utc)

    def price(day, close):
        return ("A", close, close, close, close, close, 10, dt.date(2010, 1, day), at)

    listings = spark.createDataFrame([("A", "X", "N", "S", "I")], LISTING_COLUMNS)
    store = YearlyStatsStore(spark, str(tmp_path))
    store.run(spark.createDataFrame([price(1, 1.0)], PRICE_SCHEMA), listings)
    both = spark.createDataFrame([price(1, 1.0), price(4, 3.0)], PRICE_SCHEMA)
    assert store.run(both, listings).first().percent_change == 200.0
    assert store.run(both, listings).first().avg_volume == 10.0


def test_large_changes_stay_apart_in_clusters(spark):
    rows = [(f"T{i}", 2000, c) for i, c in enumerate([150.0] * 3 + [900.0] * 3)]
    changes = spark.createDataFrame(rows, "ticker string, year int, c double")
    clusters = trend_clusters(changes, k=2)
    found = {r.ticker: r.cluster for r in clusters.collect()}
    assert found["T0"] == found["T2"] != found["T3"] == found["T5"]
    assert sorted(r.mean_change for r in cluster_profile(clusters, changes).collect()) == [
        150.0, 900.0]
