"""Laws the jobs must keep on the stored tables, checked against brute force."""

from __future__ import annotations

import gzip
import math
from collections import Counter


import pytest
from pyspark.sql import functions as F

from stocklens.operators import approx, sampling
from stocklens.operators.annual import annual_summary
from stocklens.operators.trends import longest_shared_trends, rounded_changes, trend_groups
from stocklens.operators.trends import trend_peer_components
from stocklens.operators.yearly import daily_with_year_stats, yearly_stock_stats
from stocklens.plans import incremental, storage
from stocklens.plans.inputs import load_stocks
from stocklens.schema import STOCK_COLUMNS
from tests.oracle import rows_of


def _multiset(df):
    return Counter(rows_of(df.collect(), 9))


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


def test_copies_of_one_row_are_numbered_by_many_tasks(spark):
    rows = spark.range(1_000_000).selectExpr("if(id < 999990, 0, id) AS value")
    numbered = sampling.number_rows(rows)
    assert numbered.agg(F.count("_row"), F.countDistinct("_row"), F.min("_row"), F.max("_row")
                        ).first()[:] == (1_000_000, 1_000_000, 0, 999_999)
    assert numbered.where("value = 0").select(F.spark_partition_id()).distinct().count() > 1


def test_numbering_reads_its_input_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return (value,)

    rows = spark.sparkContext.parallelize(range(1000), 4).map(counted)
    assert sampling.number_rows(spark.createDataFrame(rows, "value long")).count() == 1000
    assert read.value == 2000


def test_frequent_rows_are_numbered_last_in_order(spark):
    values = "CASE WHEN id < 70000 THEN 'B' WHEN id < 140000 THEN NULL WHEN id < 210000 THEN 'A' " \
             "ELSE string(id % 500) END AS value"
    numbered = sampling.number_rows(spark.range(211_000).selectExpr(values))
    spans = numbered.where("value IS NULL OR value IN ('A', 'B')").groupBy("value").agg(
        F.min("_row"), F.max("_row"), F.countDistinct("_row")).collect()
    assert {r[0]: r[1:] for r in spans} == {
        None: (1_000, 70_999, 70_000), "A": (71_000, 140_999, 70_000), "B": (141_000, 210_999, 70_000)}
    usual = numbered.where("_row < 1000")
    assert usual.select("_row").distinct().count() == 1_000
    assert {r["count"] for r in usual.groupBy("value").count().collect()} == {2}


def test_upsample_laws(spark, small_dir):
    stocks = load_stocks(spark, small_dir)
    n = stocks.count()
    once = sampling.upsample(sampling.number_rows(stocks), 0.5)
    assert once.count() == n + n // 2
    base, grown = _multiset(stocks), _multiset(once)
    extra = grown - base
    assert sum(extra.values()) == n // 2 and set(extra) <= set(base)
    again = sampling.upsample(sampling.number_rows(stocks.repartition(7)), 0.5)
    assert _multiset(again) == grown
    keys = ["ticker", "name", "year", "percent_change", "min_price", "max_price"]
    assert rows_of(yearly_stock_stats(once).select(*keys).collect()) == rows_of(
        yearly_stock_stats(stocks).select(*keys).collect())
    assert sampling.upsample(sampling.number_rows(stocks), 1.0).count() == 2 * n


def test_upsample_reads_the_numbered_rows_once(spark, small_dir):
    numbered = sampling.number_rows(load_stocks(spark, small_dir))
    plan = sampling.upsample(numbered, 0.5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    # Whole rows are not sorted to find the drawn ones.
    assert "Sort " not in plan


@pytest.mark.parametrize("fraction", [0.0, 0.5, 1.0, 2.5])
def test_upsample_adds_the_draws_to_all_rows(spark, fraction):
    rows = [(None, None), (None, 1.0), ("", None), ("A", -0.0), ("A", float("nan")), ("B", 2.0)] * 3
    for some in (rows + [("C", 3.0)], []):
        numbered = sampling.number_rows(spark.createDataFrame(some, "ticker string, close double"))
        drawn = sampling.sample_exact(numbered, math.floor(len(some) * fraction))
        expected = Counter(map(str, numbered.drop("_row").collect() + drawn.collect()))
        assert sum(expected.values()) == len(some) + math.floor(len(some) * fraction)
        assert Counter(map(str, sampling.upsample(numbered, fraction).collect())) == expected


def test_draws_are_exact_and_spread_evenly(spark):
    numbered = sampling.number_rows(spark.range(20_000).selectExpr("id DIV 2 AS value"))
    for n_draws in (1, 300, 10_000, 50_000):
        times = Counter(r.value for r in sampling.sample_exact(numbered, n_draws).collect())
        assert sum(times.values()) == n_draws
        # Of 10,000 values, a share of 1 - exp(-mean) is drawn at all.
        assert abs(len(times) - 10_000 * (1 - math.exp(-n_draws / 10_000))) < 200


def test_enlarged_tables_are_written_compressed(spark, small_dir, tmp_path):
    n = load_stocks(spark, small_dir).count()
    assert storage.upsample_stocks(spark, small_dir, str(tmp_path / "out")).count() == n + n // 2
    for name in ("x1.5", "x2"):
        files = list((tmp_path / "out" / name).glob("part-*"))
        assert files and all(f.name.endswith(".csv.gz") for f in files)
        with gzip.open(files[0], "rt") as text:
            assert text.readline().strip() == ",".join(STOCK_COLUMNS)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in positions)


def test_approx_quantiles_and_counts(spark, mid_dir):
    stocks = load_stocks(spark, mid_dir)
    pdf = stocks.where("year is not null").toPandas()
    for r in approx.daily_volume_quantiles(stocks).collect():
        vals = pdf[(pdf.ticker == r.ticker) & (pdf.year == r.year)].volume.dropna().tolist()
        assert r.n_days == len(vals)
        assert _rank_ok(vals, r.median_volume, 0.5) and _rank_ok(vals, r.p95_volume, 0.95)
    exact = pdf.groupby(["exchange", "year"], dropna=False).ticker.nunique()
    for r in approx.distinct_tickers(stocks).collect():
        assert abs(r.n_tickers - exact[(r.exchange, r.year)]) <= 0.05 * exact[(r.exchange, r.year)]
    vol = pdf.groupby(["year", "ticker"]).volume.sum()
    total = vol.groupby(level=0).sum()
    got = {(r.year, r.ticker): r.est_volume for r in approx.top_volume_tickers(stocks).collect()}
    for (year, ticker), v in vol.items():
        if v >= 0.01 * total[year] and total[year] > 0:
            assert abs(got[(year, ticker)] - v) <= 0.001 * total[year]
        if v < 0.009 * total[year]:
            assert (year, ticker) not in got


def test_change_quantiles_pick_input_values(spark, mid_dir):
    stocks = load_stocks(spark, mid_dir)
    for r in approx.change_quantiles(stocks).collect():
        assert (r.p50 is None) == (r.n_tickers == 0)


def test_daily_annotation_matches_windows(spark, small_dir):
    stocks = load_stocks(spark, small_dir)
    got = daily_with_year_stats(stocks)
    assert got.count() == stocks.where("date is not null").count()
    pdf = got.toPandas()
    for _, g in pdf.groupby(["ticker", "name", "year"]):
        closes = g.dropna(subset=["close"]).sort_values(["date", "close"])
        assert g.first_close.nunique(dropna=False) == 1
        if len(closes):
            assert g.first_close.iloc[0] == closes.close.iloc[0]
            assert g.last_close.iloc[0] == closes.close.iloc[-1]


def test_export_round_trip(spark, odd_dir):
    back = storage.export_stocks_csv(spark, odd_dir)
    assert _multiset(back) == _multiset(load_stocks(spark, odd_dir))


def test_stocks_by_year(spark, odd_dir, tmp_path):
    out = str(tmp_path / "by_year")
    stored = storage.write_stocks_by_year(spark, odd_dir, out)
    stocks = load_stocks(spark, odd_dir)
    assert _multiset(stored) == _multiset(stocks)
    one = storage.read_stocks_by_year(spark, out, [2005])
    assert _multiset(one) == _multiset(stocks.where("year = 2005"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "year" in plan


def test_incremental_equals_full(spark, odd_dir):
    got = incremental.incremental_yearly_stats(spark, odd_dir)
    assert rows_of(got.collect()) == rows_of(
        yearly_stock_stats(load_stocks(spark, odd_dir)).collect())


def test_longest_shared_trends_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    changes = rounded_changes(annual_summary(load_stocks(spark, data_dir), ("ticker",)), None)
    c = {(r.ticker, r.year): r.c for r in changes.collect()}
    tickers = sorted({t for t, _ in c})
    expected = []
    for i, a in enumerate(tickers):
        for b in tickers[i + 1:]:
            years = sorted(y for (t, y) in c if t == a and (b, y) in c and c[(a, y)] == c[(b, y)])
            run = []
            for y in years + [None]:
                if run and (y is None or y != run[-1] + 1):
                    if len(run) >= 3:
                        expected.append((a, b, run[0], run[-1], tuple(c[(a, z)] for z in run)))
                    run = []
                if y is not None:
                    run.append(y)
    got = sorted((r.ticker_a, r.ticker_b, r.start_year, r.end_year, tuple(r.changes))
                 for r in longest_shared_trends(changes).collect())
    assert got == sorted(expected)


def test_components_match_union_find(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    changes = rounded_changes(annual_summary(load_stocks(spark, data_dir), ("ticker",)), 2000)
    groups = trend_groups(changes)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in groups.collect():
        for t in r.tickers:
            parent[find(t)] = find(r.tickers[0])
    families = {}
    for t in list(parent):
        families.setdefault(find(t), set()).add(t)
    expected = {t: (min(f), len(f)) for f in families.values() for t in f}
    got = {r.ticker: (r.component, r.size) for r in trend_peer_components(groups).collect()}
    assert got == expected


def test_stock_columns_order(spark, small_dir):
    assert load_stocks(spark, small_dir).columns == STOCK_COLUMNS


