"""Days of arrival and instants in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def micros_at_midnight(date: Column) -> Column:
    """Microseconds from the epoch to 00:00 UTC on ``date``."""
    return F.unix_date(date) * F.lit(MICROS_PER_DAY)


def utc_date(instant: Column) -> Column:
    """The calendar day in UTC of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))
