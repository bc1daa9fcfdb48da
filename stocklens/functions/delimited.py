"""Column functions for quote-aware delimited text, evaluated inside the JVM.

A field is either quoted, ``"..."`` with an inner quote written twice, or unquoted,
running to the next separator. Lines are split with regular expressions over the
line text, so parsing stays in whole-stage generated code and never calls Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def _field_pattern(sep: str, lenient: bool) -> str:
    s = re.escape(sep)
    # A quoted field closes with a quote; a lenient one may instead run to the line's end.
    quoted = '"(?:[^"]|"")*+"' if not lenient else '"(?:[^"]|"")*+(?:"|$)'
    unquoted = f'[^{s}"][^{s}]*+'
    return f"(?:{quoted}|{unquoted}|)"


def well_formed(line: Column, raw: Column, sep: str, n_fields: int) -> Column:
    """True when the line is exactly its ``n_fields`` raw fields: quotes closed, nothing
    after a closing quote but a separator."""
    return (F.size(raw) == n_fields) & (F.array_join(raw, sep) == line)


def field_pattern(sep: str, lenient: bool = True) -> str:
    """The pattern of a separator and the field after it, which is its only group."""
    return f"{re.escape(sep)}({_field_pattern(sep, lenient)})"


def raw_fields(line: Column, sep: str, lenient: bool = False) -> Column:
    """The line's fields, still quoted, as an array of strings.

    The separator is put in front of the line so that every field match starts at a
    separator; a separator inside a quoted field is consumed by the quoted match.
    """
    return F.regexp_extract_all(
        F.concat(F.lit(sep), line), F.lit(field_pattern(sep, lenient)), 1)


def unquote(field: Column) -> Column:
    """Field text: surrounding quotes removed and doubled quotes made single."""
    inner = F.regexp_replace(F.regexp_replace(field, '^"', ""), '"$', "")
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def empty_to_null(text: Column) -> Column:
    """Empty text stands for a missing value."""
    return F.when(text != "", text)


# Strict forms of the numeric and date fields of a stock line.
DECIMAL_RE = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
WHOLE_RE = r"^\s*[+-]?[0-9]+\s*$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_decimal(text: Column) -> Column:
    """A finite decimal number, or null (NaN, words and numbers too large never convert)."""
    number = F.trim(text).try_cast("double")
    return F.when(text.rlike(DECIMAL_RE) & (F.abs(number) < float("inf")), number)


def to_whole(text: Column, type_name: str = "bigint") -> Column:
    """A whole number without point or exponent that fits ``type_name``, or null."""
    return F.when(text.rlike(WHOLE_RE), F.trim(text).try_cast(type_name))


def to_iso_date(text: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, or null."""
    return F.when(text.rlike(DATE_RE), text.try_cast("date"))
