"""Column expressions over the words and lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The text's maximal runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(text, SPACES), "")


def covered_by_repeats(words: Column, width: int) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    Windows are compared by 64-bit hashes. Only texts with a repeated window sort them.
    """
    def window_hashes(hashes: Column) -> Column:
        last = F.size(hashes) - width
        return F.when(last >= 0, F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*(hashes[i + k] for k in range(width))))
        ).otherwise(F.array().cast("array<bigint>"))

    def union_length(sorted_windows: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["h"] == b["h"], F.lit(False))

        repeated = F.filter(sorted_windows, lambda w, k: same(w, F.get(sorted_windows, k - 1))
                            | same(w, F.get(sorted_windows, k + 1)))
        starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(starts, zero, lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(width), i - acc["last"])).alias("n"), i.alias("last")))["n"]

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(
        window_hashes(hashes), lambda windows: F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(
                F.sort_array(F.transform(windows, lambda h, i: F.struct(
                    h.alias("h"), i.alias("i")))), union_length))))
