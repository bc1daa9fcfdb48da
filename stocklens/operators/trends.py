"""Job three: stocks whose rounded yearly changes agree over consecutive years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.numeric import round2
from stocklens.operators.graph import connected_components


def rounded_changes(summary: DataFrame, min_year: int | None = 2000) -> DataFrame:
    """``(ticker, year, c)``: the yearly change rounded to two places, defined years only.

    ``summary`` is the annual summary keyed by ticker; ``min_year`` bounds the years
    (inclusive) and ``None`` keeps all of them.
    """
    rows = summary.where(F.col("percent_change").isNotNull())
    if min_year is not None:
        rows = rows.where(F.col("year") >= min_year)
    return rows.select("ticker", "year", round2(F.col("percent_change")).alias("c"))


def consecutive_runs(changes: DataFrame, length: int = 3, min_start_year: int | None = None,
                     max_start_year: int | None = None) -> DataFrame:
    """Sliding runs of ``length`` consecutive years per ticker; a missing year breaks a run.

    Output: ticker, start_year, c0 .. c{length-1}. The window runs over one ticker's
    yearly rows, a few dozen at most.
    """
    w = Window.partitionBy("ticker").orderBy("year")
    cols = [F.col("c").alias("c0")]
    for i in range(1, length):
        cols.append(F.lead("c", i).over(w).alias(f"c{i}"))
    runs = changes.select(
        "ticker", F.col("year").alias("start_year"), *cols,
        F.lead("year", length - 1).over(w).alias("end_year"),
    ).where(F.col("end_year") == F.col("start_year") + (length - 1)).drop("end_year")
    if min_start_year is not None:
        runs = runs.where(F.col("start_year") >= min_start_year)
    if max_start_year is not None:
        runs = runs.where(F.col("start_year") <= max_start_year)
    return runs


def run_changes(length: int = 3):
    """The run's values ``c0 .. c{length-1}`` as an array column."""
    return F.array(*[F.col(f"c{i}") for i in range(length)])


def trend_matches(changes: DataFrame, length: int = 3, max_start_year: int = 2016) -> DataFrame:
    """For each anchor ticker and run of ``length`` years, the other tickers whose changes
    equal the anchor's in the run's last ``length - 1`` years.

    Peers need not have the first year, so they are found among runs of
    ``length - 1`` years: those are grouped by start year and values, groups without
    a second ticker are dropped, and each anchor joins its group on equal keys. No
    pair of tickers is ever enumerated; a group's ticker list is built once. Both run
    lengths come from one window pass over the yearly changes.
    """
    tail = length - 1
    w = Window.partitionBy("ticker").orderBy("year")
    runs = changes.select(
        "ticker", F.col("year").alias("start_year"),
        *[(F.col("c") if i == 0 else F.lead("c", i).over(w)).alias(f"c{i}")
          for i in range(length)],
        *[F.lead("year", i).over(w).alias(f"y{i}") for i in (tail - 1, tail)],
    )
    tail_keys = [f"c{i}" for i in range(tail)]
    groups = (
        runs.where(F.col(f"y{tail - 1}") == F.col("start_year") + (tail - 1))
        .groupBy("start_year", *tail_keys)
        .agg(F.sort_array(F.collect_list("ticker")).alias("members"))
        .where(F.size("members") >= 2)
        .select((F.col("start_year") - 1).alias("g_start"),
                *[F.col(f"c{i}").alias(f"g{i + 1}") for i in range(tail)], "members")
    )
    anchors = runs.where((F.col(f"y{tail}") == F.col("start_year") + tail)
                         & (F.col("start_year") <= max_start_year))
    on = [F.col("start_year") == F.col("g_start")] + [
        F.col(f"c{i}") == F.col(f"g{i}") for i in range(1, length)]
    joined = anchors.join(groups, on, "inner")
    peers = F.array_remove(F.col("members"), F.col("ticker"))
    return (
        joined.select(
            F.concat(F.array(F.col("ticker")), peers).alias("tickers"),
            "start_year",
            F.array(*[F.col(f"c{i}") for i in range(length)]).alias("changes"),
        )
        .where(F.size("tickers") >= 2)
    )


def trend_groups(changes: DataFrame, length: int = 3, min_start_year: int = 2000,
                 max_start_year: int = 2016) -> DataFrame:
    """Groups of two or more tickers sharing all ``length`` values of a run, per start year."""
    runs = consecutive_runs(changes, length, min_start_year, max_start_year)
    keys = [f"c{i}" for i in range(length)]
    return (
        runs.groupBy("start_year", *keys)
        .agg(F.sort_array(F.collect_list("ticker")).alias("tickers"))
        .where(F.size("tickers") >= 2)
        .select("tickers", "start_year", run_changes(length).alias("changes"))
    )


def longest_shared_trends(changes: DataFrame, min_length: int = 3) -> DataFrame:
    """Every maximal run of ``min_length`` or more consecutive years in which two tickers'
    rounded changes are equal, one row per pair ``a < b`` and run.

    Pairs come from an equi-join of ``min_length``-year windows on their start year and
    values; overlapping windows of one pair are then merged into maximal runs by the
    gaps-and-islands method (start year minus its position in the pair's sequence).
    """
    runs = consecutive_runs(changes, min_length)
    keys = ["start_year"] + [f"c{i}" for i in range(min_length)]
    a = runs.select(F.col("ticker").alias("ticker_a"), *keys)
    b = runs.select(F.col("ticker").alias("ticker_b"), *keys)
    pairs = a.join(b, keys).where(F.col("ticker_a") < F.col("ticker_b"))
    w = Window.partitionBy("ticker_a", "ticker_b").orderBy("start_year")
    islands = pairs.withColumn("island", F.col("start_year") - F.row_number().over(w))
    last = [f"c{i}" for i in range(1, min_length)]
    merged = islands.groupBy("ticker_a", "ticker_b", "island").agg(
        F.min("start_year").alias("start_year"),
        F.max("start_year").alias("last_start"),
        F.sort_array(F.collect_list(F.struct("start_year", "c0"))).alias("heads"),
        F.max_by(F.array(*[F.col(c) for c in last]), F.col("start_year")).alias("tail"),
    )
    return merged.select(
        "ticker_a", "ticker_b", "start_year",
        (F.col("last_start") + (min_length - 1)).alias("end_year"),
        F.concat(F.transform("heads", lambda h: h.getField("c0")), F.col("tail")).alias("changes"),
    )


def trend_peer_components(groups: DataFrame) -> DataFrame:
    """``(ticker, component, size)``: tickers linked through shared trend groups.

    Each group links its members to its smallest ticker only (a star, linear in the
    group's size) which connects the same families as linking every pair.
    """
    edges = groups.select(
        F.explode("tickers").alias("src"), F.array_min("tickers").alias("dst"))
    components = connected_components(edges)
    return components.select(F.col("node").alias("ticker"), "component", "size")
