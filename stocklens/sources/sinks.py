"""Writers: delimited text, tab-separated folders, plain text lines and partitioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Quotes are doubled inside quoted fields and outer spaces are kept. Empty text is written
# as "" and a null as \N, so the two never read back as each other.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "\\N",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Line breaks and the backslash itself are written as a backslash and a letter. The backslash
# comes first here and last when reading.
_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(f.name)).alias(f.name) if isinstance(
        f.dataType, StringType) else f.name for f in df.schema))


def _escaped(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    mode: str = "overwrite", compression: str = "none") -> None:
    """Write delimited text with one header row per file, replacing earlier output."""
    _text_columns(df, _escaped).write.mode(mode).options(**_CSV_OPTIONS).csv(
        path, sep=sep, header=header, compression=compression)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """Read text written by :func:`write_delimited` back with a fixed schema."""
    return _text_columns(spark.read.options(**_CSV_OPTIONS).schema(schema).csv(
        path, sep=sep, header=header, mode="FAILFAST"), _unescaped)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Tab-separated rows without a header, replacing the folder."""
    write_delimited(df, path, sep="\t", header=False, mode=mode)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One text line per row of a single string column. ``mode='error'`` refuses to
    replace an existing folder."""
    lines.write.mode(mode).text(path)


def preview(rows: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows in full width, to look at a result before using it."""
    rows.show(n, truncate=False)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Parquet split into one folder per value of ``column``.

    Only the partitions present in ``df`` are replaced, so rewriting some years keeps
    the others; a later read filtered on ``column`` lists only the matching folders. Rows
    are gathered by ``column`` first, so each folder gets few files; large values are split.
    """
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
