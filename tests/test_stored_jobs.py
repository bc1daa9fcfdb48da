"""Jobs that write reports or keep stored tables: written text, order, reruns and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stocklens.operators.annual import annual_summary
from stocklens.operators.joins import join_listings
from stocklens.plans import jobs, storage, yearly
from stocklens.plans.inputs import load_stocks
from stocklens.schema import STOCK_COLUMNS
from stocklens.sources.stock_files import read_lines_validated
from stocklens.sources.tables import read_stock_lines
from tests.oracle import rows_of

HEADER = ",".join(STOCK_COLUMNS)


def written_lines(folder) -> list[str]:
    """The text lines of a folder in the order of its files."""
    return [line for part in sorted(Path(folder).glob("part-*"))
            for line in part.read_text(encoding="utf-8").splitlines()]


@pytest.fixture
def file_lines(spark, tmp_path):
    """A data folder with the given lines of one stock file."""
    def store(*lines: str) -> str:
        rows = [("a.csv", i, line) for i, line in enumerate([HEADER, *lines], 1)]
        spark.createDataFrame(rows, "path string, line_no long, line string").write.parquet(
            str(tmp_path / "stock_file_lines.parquet"))
        return str(tmp_path)
    return store


def test_each_report_uses_every_line_it_can(spark, file_lines, tmp_path, capfd):
    data_dir = file_lines(
        "A,1,10,9,11,5,2001-01-02,2001,X,Ann,TECH,chips",
        "A,abc,20,9,11,5,2001-06-02,2001,X,Ann,TECH,chips",  # no report needs the open
        "A,1,30,-,11,7,2001-12-30,2001,X,Ann,TECH,chips",  # the low is for stats only
        "A,1,60,9,11,1.5,2001-12-31,2001,X,Ann,TECH,chips",  # trends need no volume
        "A,1,oops,9,11,5,2001-12-31,2001,X,Ann,TECH,chips",
        "A,1,90,9,11,5,2001-12-31,2001,X,Ann,TECH",
        "B,1,5,4,6,100,2001-03-01,2001,X,Bob,ARTS,film",
        "B,1,6,4,6,100,2001-03-02,2001,X,Bob,ARTS,film",
        *(f"{t},1,{c},1,9,5,{y}-0{m}-01,{y},X,{t},TECH,chips" for t in "PQ"
          for y, m, c in [(2005, 1, 10), (2005, 2, 11), (2006, 1, 10), (2006, 2, 12),
                          (2007, 1, 10), (2007, 2, 9.5)]))
    report = jobs.all_reports_job(spark, data_dir, str(tmp_path / "out"), preview_lines=2)
    stats, industry, trend = (written_lines(tmp_path / "out" / name)
                              for name in ("stats", "industry", "trend"))
    assert sorted(map(tuple, report.collect())) == sorted(
        [("stats", x) for x in stats] + [("industry", x) for x in industry]
        + [("trend", x) for x in trend])
    assert stats[:2] == ["A\tAnn\t2001\t100.00\t9.0\t11.0\t5.00",
                         "B\tBob\t2001\t20.00\t4.0\t6.0\t100.00"]
    assert stats == sorted(stats)
    assert industry == [
        "TECH\tchips\t2001\t200.00\tA\t200.00\tA\t17", "TECH\tchips\t2006\t20.00\tP\t20.00\tP\t10",
        "TECH\tchips\t2005\t10.00\tP\t10.00\tP\t10", "TECH\tchips\t2007\t-5.00\tP\t-5.00\tP\t10",
        "ARTS\tfilm\t2001\t20.00\tB\t20.00\tB\t200"]
    assert sorted(trend) == ["P, Q\t2005:10.0\t2006:20.0\t2007:-5.0",
                             "Q, P\t2005:10.0\t2006:20.0\t2007:-5.0"]
    shown = capfd.readouterr().out
    assert all(line.split("\t")[0] in shown for line in (stats[0], industry[0], trend[0]))
    assert "only showing top 2 rows" in shown


@pytest.mark.parametrize("job", [jobs.stock_stats_job, jobs.industry_report_job, jobs.trend_job])
def test_file_jobs_write_what_they_return(spark, small_dir, tmp_path, job):
    rows = job(spark, small_dir, str(tmp_path / "out")).count()
    lines = written_lines(tmp_path / "out")
    assert len(lines) == rows > 0
    if job is not jobs.trend_job:
        keys = [line.split("\t")[0] for line in lines]
        assert keys == sorted(keys, key=str.encode)


def test_required_fields_alone_decide(spark, file_lines):
    lines = read_stock_lines(spark, file_lines(
        "A,abc,10,9,11,5,2001-01-02,2001,X,Ann,TECH,chips",
        "B,1,abc,9,11,5,2001-01-02,2001,X,Ann,TECH,chips"))
    kept = read_lines_validated(lines, ["close", "date"]).collect()
    assert [(r.ticker, r.open, r.close) for r in kept] == [("A", None, 10.0)]
    assert read_lines_validated(lines).collect() == []


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_table_needs_no_shuffle(spark, mid_dir, tmp_path):
    for run in ("first", "second"):
        summary = storage.stocks_by_ticker_table(spark, mid_dir, "bucketed_stocks",
                                                 str(tmp_path / run))
    table = spark.table("bucketed_stocks")
    assert rows_of(table.collect()) == rows_of(load_stocks(spark, mid_dir).collect())
    assert rows_of(summary.collect()) == rows_of(yearly.annual_summary(spark, mid_dir).collect())
    assert "Exchange" not in plan_of(summary)
    totals = annual_summary(table).select("ticker", F.col("year").alias("in_year"), "last_close")
    joined = join_listings(table, totals.hint("merge"))
    assert "Exchange" not in plan_of(joined)
    spark.sql("DROP TABLE bucketed_stocks")
