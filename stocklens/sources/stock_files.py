"""Parsing the delimited stock export files.

The files arrive as ``(path, line_no, line)`` rows. Files ending ``.ssv`` use ``;`` and
all others ``,``. Every step is a column expression, so a scan of any size parses in
parallel with no shuffle, and one bad line never fails a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.delimited import (
    clean_line, empty_to_null, raw_fields, to_decimal, to_iso_date, to_whole, unquote,
    well_formed,
)
from stocklens.schema import STOCK_COLUMNS

HEADER_FIELDS = STOCK_COLUMNS
PRICE_FIELDS = ["open", "close", "low", "high"]
TEXT_FIELDS = ["ticker", "exchange", "name", "sector", "industry"]
# The checked fields, in header order; the first that fails names a rejected line.
CHECKED_FIELDS = ["open", "close", "low", "high", "volume", "date", "year"]


def separator_of(path: Column) -> Column:
    return F.when(path.endswith(".ssv"), F.lit(";")).otherwise(F.lit(","))


def _by_separator(path: Column, build) -> Column:
    """Evaluate ``build(sep)`` with the separator of the row's file."""
    return F.when(path.endswith(".ssv"), build(";")).otherwise(build(","))


def _once(value: Column) -> Column:
    """``value`` behind an explode of one element, which keeps Spark from copying the parsing
    into every expression and filter that uses it."""
    return F.explode(F.array(value))


def _converted(name: str, text: Column) -> Column:
    if name in PRICE_FIELDS:
        return to_decimal(text)
    if name == "volume":
        return to_whole(text, "bigint")
    if name == "year":
        return to_whole(text, "int")
    if name == "date":
        return to_iso_date(text)
    return empty_to_null(text)


def split_lines(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Data lines with their unquoted fields.

    Blank lines and header lines are dropped. Adds ``text`` (the cleaned line),
    ``fields`` (array of field texts) and ``ok_shape`` (the line splits into exactly
    twelve fields with every quote closed).
    """
    path = F.col("path")
    text = clean_line(F.col("line"))
    header = _by_separator(path, lambda s: F.lit(s.join(HEADER_FIELDS)))
    data = (
        lines.withColumn("text", text)
        .where((F.col("text") != "") & (F.col("text") != header))
    )
    raw = _by_separator(path, lambda s: raw_fields(F.col("text"), s, lenient))
    shape = _by_separator(path, lambda s: well_formed(
        F.col("text"), F.col("raw"), s, len(HEADER_FIELDS)))
    return (
        data.withColumn("raw", _once(raw))
        .withColumn("fields", F.transform("raw", unquote))
        .withColumn("ok_shape", shape)
    )


def _typed_columns() -> list[Column]:
    return [
        _converted(name, F.get(F.col("fields"), i)).alias(name)
        for i, name in enumerate(HEADER_FIELDS)
    ]


def read_lines_lenient(lines: DataFrame) -> DataFrame:
    """Every data line as a typed row; fields that do not convert become null.

    Fields are taken by position: missing trailing fields are null, extra ones are
    ignored and an unterminated quote runs to the end of the line.
    """
    return split_lines(lines, lenient=True).select("path", "line_no", *_typed_columns())


def _typed(lines: DataFrame) -> DataFrame:
    """Data lines with their typed fields, and ``ok_shape``."""
    return split_lines(lines).select("path", "line_no", "line", "ok_shape", _once(
        F.struct(*_typed_columns())).alias("typed")).select("path", "line_no", "line", "ok_shape",
                                                            "typed.*")


def _checked(lines: DataFrame, required: Sequence[str] = CHECKED_FIELDS) -> DataFrame:
    reason = F.when(~F.col("ok_shape"), F.lit("field_count"))
    for name in required:
        reason = reason.when(F.col(name).isNull(), F.lit(name))
    return _typed(lines).withColumn("reason", reason)


def read_lines_validated(lines: DataFrame, required: Sequence[str] = CHECKED_FIELDS) -> DataFrame:
    """Typed rows of the well-formed lines whose ``required`` fields all convert; other fields
    that do not convert are null."""
    checked = _checked(lines, required)
    return checked.where(F.col("reason").isNull()).select("path", "line_no", *HEADER_FIELDS)


def read_lines_for(lines: DataFrame, uses: dict[str, Sequence[str]]) -> DataFrame:
    """Typed rows of the well-formed lines from a single parse, for several uses at once.

    ``uses`` names the fields that each use needs. Column ``for_<use>`` tells whether they all
    convert in a row; rows that are of no use are dropped.
    """
    typed = _typed(lines).where("ok_shape").select(*HEADER_FIELDS, *(
        reduce(Column.__and__, (F.col(name).isNotNull() for name in fields)).alias(f"for_{use}")
        for use, fields in uses.items()))
    return typed.where(reduce(Column.__or__, (F.col(f"for_{use}") for use in uses)))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every rejected data line, exactly as stored, with the reason it failed."""
    checked = _checked(lines)
    return checked.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def validate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid typed rows, rejected lines with reasons)`` from one parse of the lines."""
    checked = _checked(lines)
    valid = checked.where(F.col("reason").isNull()).select("path", "line_no", *HEADER_FIELDS)
    bad = checked.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return valid, bad
