"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["price_history", "company_listings", "stock_file_lines"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, places: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, dt.datetime):
        # Spark hands back local wall-clock time, DuckDB an aware instant: compare in UTC.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, places), _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(rows, places: int = 6) -> list:
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=repr)


def assert_same_rows(df, data_dir: str, sql: str, places: int = 6) -> int:
    """Assert the DataFrame equals the SQL result as a multiset (floats to ``places``)."""
    got = rows_of(df.collect(), places)
    expected = rows_of(duck(data_dir).execute(sql).fetchall(), places)
    assert len(got) == len(expected)
    assert got == expected
    return len(got)
