"""Stock files as a catalog table, and the jobs written in SQL over it."""

from __future__ import annotations
from stocklens.operators.yearly import yearly_stock_stats
from stocklens.plans import table_jobs
from stocklens.sources.stock_files import read_lines_lenient, read_lines_validated
from stocklens.sources.tables import read_stock_lines
from tests.oracle import rows_of


def test_table_replaces_an_older_one_and_equals_the_lenient_scan(spark, data_root):
    data_dir = str(data_root / "odd")
    spark.sql("DROP TABLE IF EXISTS stocks")
    spark.range(3).write.saveAsTable("stocks")
    expected = rows_of(read_lines_lenient(read_stock_lines(spark, data_dir))
                       .drop("path", "line_no").collect())
    for _ in range(2):
        assert rows_of(table_jobs.stock_catalog_table(spark, data_dir).collect()) == expected
    assert spark.sql("SELECT count(*) FROM stocks").first()[0] == len(expected)
    assert rows_of(spark.newSession().table("stocks").collect()) == expected


def test_inferred_reader_names_columns(spark, small_dir):
    df = table_jobs.read_stock_lines_inferred(spark, small_dir)
    assert "close" in df.columns and "path" not in df.columns
    lines = [r.line.lstrip("\ufeff") for r in read_stock_lines(spark, small_dir).collect()]
    known = read_lines_validated(read_stock_lines(spark, small_dir))
    tickers = {r.ticker for r in known.select("ticker").distinct().collect()}
    found = {r.ticker for r in df.select("ticker").distinct().collect()}
    assert tickers - {None} <= found
    assert df.count() <= sum(bool(line.strip()) for line in lines)
