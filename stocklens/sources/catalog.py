"""Catalog tables over folders of delimited stock files, for jobs written in SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stocklens.functions.delimited import BOM, DATE_RE, DECIMAL_RE, WHOLE_RE, field_pattern
from stocklens.sources.stock_files import HEADER_FIELDS, PRICE_FIELDS


def typed_lines_sql(files: str) -> str:
    """SQL for the typed rows of every data line of text table ``files``, as
    :func:`stocklens.sources.stock_files.read_lines_lenient` gives them."""
    def by_dialect(build: Callable[[str], str]) -> str:
        return f"if(semicolons, {build(';')}, {build(',')})"

    def typed(i: int, name: str) -> str:
        field, trimmed = f"get(fields, {i})", f"trim(get(fields, {i}))"
        if name in PRICE_FIELDS:
            number = f"try_cast({trimmed} AS DOUBLE)"
            return f"CASE WHEN {field} RLIKE r'{DECIMAL_RE}' AND abs({number}) < DOUBLE('Infinity') THEN {number} END"
        if name in ("volume", "year"):
            kind = "BIGINT" if name == "volume" else "INT"
            return f"CASE WHEN {field} RLIKE r'{WHOLE_RE}' THEN try_cast({trimmed} AS {kind}) END"
        if name == "date":
            return f"CASE WHEN {field} RLIKE r'{DATE_RE}' THEN try_cast({field} AS DATE) END"
        return f"nullif({field}, '')"

    columns = ",\n  ".join(f"{typed(i, name)} AS {name}" for i, name in enumerate(HEADER_FIELDS))
    return f"""
SELECT
  {columns}
FROM (
  SELECT transform(raw, f -> if(startswith(f, '"'), replace(
    regexp_replace(regexp_replace(f, '^"', ''), '"$', ''), '""', '"'), f)) AS fields
  FROM (
    SELECT regexp_replace(regexp_replace(value, '^{BOM}', ''), r'\r$', '') AS text,
           _metadata.file_path RLIKE r'path=[^/]*[.]ssv/' AS semicolons
    FROM {files}
  )
  LATERAL VIEW explode(array(regexp_extract_all(
    concat({by_dialect(lambda s: f"'{s}'")}, text), {by_dialect(lambda s: f"r'{field_pattern(s)}'")}, 1))) AS raw
  WHERE text <> '' AND text <> {by_dialect(lambda s: f"'{s.join(HEADER_FIELDS)}'")}
)"""


def write_stock_files(lines: DataFrame, location: str) -> None:
    """Write ``(path, line_no, line)`` rows as text files, one folder for each path.

    Every file holds its lines in order, with their text unchanged."""
    (lines.repartition("path").sortWithinPartitions("path", "line_no")
     .select("path", "line").write.partitionBy("path").text(location))


def register_stock_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register the stock files under ``location`` as table ``name`` for SQL.

    ``<name>_files`` is an external text table over the location, never a copy of its
    rows; ``name`` is a view over it that parses every data line leniently into the
    twelve typed columns (fields that do not convert are null). Both belong to the catalog,
    so every session can query them. Any earlier table or view of either name is dropped
    first, so rows are never duplicated.
    """
    files = f"{name}_files"
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")
    spark.sql(f"DROP TABLE IF EXISTS {files}")
    spark.sql(
        f"CREATE TABLE {files} USING text "
        f"OPTIONS (path '{location}', recursiveFileLookup 'true')"
    )
    spark.sql(f"CREATE VIEW {name} AS {typed_lines_sql(files)}")
    return spark.table(name)


def write_bucketed_table(rows: DataFrame, name: str, key: str, order: list[str],
                         location: str) -> None:
    """Store ``rows`` as catalog table ``name``, in files by the hash of ``key``.

    Replaces a table of that name. Rows are gathered by key first, so each bucket is one file.
    Later groupings and joins by the key need no shuffle.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(buckets, key).write.mode("overwrite").option("path", location)
     .bucketBy(buckets, key).sortBy(*order).saveAsTable(name))


def read_stocks_inferred(spark: SparkSession, location: str) -> DataFrame:
    """Read the stock files with header names and types inferred from the values.

    ``.csv`` and ``.ssv`` files are read with their own separators and combined by
    column name; a column missing from one dialect is null there.
    """
    parts = []
    for ending, sep in ((".csv", ","), (".ssv", ";")):
        parts.append(spark.read.csv(f"{location}/path=*{ending}", sep=sep, header=True,
                                    inferSchema=True, quote='"', escape='"'))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)
