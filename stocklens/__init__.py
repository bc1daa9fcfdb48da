"""stocklens: daily stock-market analytics as composable Spark DataFrame jobs.

The package turns a raw feed of daily price bars, a table of company listings
and delimited stock export files into yearly statistics per stock, a yearly
industry report and groups of stocks sharing multi-year trends.

Layout:
    sources/    readers and writers (parquet tables, delimited stock files, catalog tables)
    functions/  Column -> Column helpers (percent change, rounding, parsing, formatting)
    operators/  DataFrame -> DataFrame building blocks (joins, yearly aggregates, runs, sampling)
    plans/      the named jobs, each a function of (spark, data_dir) returning a DataFrame
    streaming/  Structured Streaming versions of the ingest and maintenance jobs
"""

__all__ = ["schema", "session"]
