"""Numeric column functions shared by the yearly jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(start: Column, end: Column) -> Column:
    """``(end - start) / start * 100``; null when start is 0 or either side is null."""
    return F.when(start != 0, (end - start) / start * F.lit(100.0))


def round2(x: Column) -> Column:
    """Round to two decimals, halves away from zero; never yields negative zero."""
    return F.round(x, 2) + F.lit(0.0)


def year_of(date: Column) -> Column:
    """Calendar year of a date as an int (null for a null date)."""
    return F.year(date).cast("int")
