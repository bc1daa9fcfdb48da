"""Rejecting low-quality documents by a table of thresholds, in one projection."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.text_counts import covered_by_repeats, let, words_of
from stocklens.sources.tables import read_table

# Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is that it for with as was on are by this be from or an at not have "
    "der die das und ist den von zu mit dem im auf des ein eine sich nicht "
    "le la les et de du un une est dans qui pour sur au par que des pas "
    "el los las en y se del con por para lo una es su"
).split()


class Rule(NamedTuple):
    """Keep a document while ``count / base`` lies between ``low`` and ``high``.

    The rule applies from ``min_words`` words on, as ratios of short texts say little.
    """

    name: str
    count: str
    base: str
    low: float
    high: float
    min_words: int = 0


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.5, 12.0),
    Rule("symbols per word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("runs of marks per word", "n_mark_runs", "n_words", 0.0, 0.1),
    Rule("stop words", "n_stop_words", "n_words", 0.06, 1.0, min_words=30),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.0, 0.5, min_words=30),
)


def text_counts(text: Column) -> Column:
    """The counts that rules refer to, as one struct; a null text counts as empty."""
    def counts(text: Column, words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")
            .alias("n_symbols"),
            F.regexp_count(text, F.lit(r"!!+|\?\?+|\.\.\.+")).cast("long").alias("n_mark_runs"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long")
            .alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            covered_by_repeats(words, 5).cast("long").alias("n_repeat_words"),
        )

    with_word = F.lit(r"[^\x20\x09-\x0D]")
    return let(F.coalesce(text, F.lit("")), lambda t: let(words_of(t), lambda words: let(
        F.filter(F.split(t, "\n"), lambda line: F.regexp_like(line, with_word)),
        lambda lines: counts(t, words, lines))))


def passes(counts: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the counts in column ``counts`` satisfy every rule of the table."""
    def holds(rule: Rule) -> Column:
        count, base = F.col(f"{counts}.{rule.count}"), F.col(f"{counts}.{rule.base}")
        return (F.col(f"{counts}.n_words") < rule.min_words) | (
            (count >= rule.low * base) & (count <= rule.high * base))

    return reduce(Column.__and__, map(holds, rules), F.lit(True))


def fails_base(counts: str) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated five-word windows."""
    words = F.col(f"{counts}.n_words")
    return (words < 10) | (100 * F.col(f"{counts}.n_repeat_words") > 20 * words)


def rate_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(document, counts, base_failed, kept)``: each row as it came, with its verdict.

    The row stays in a struct, so its columns can have any names. Empty and null texts fail.
    """
    # explode() of a single element computes the counts once; filters stay above it.
    rated = documents.select(F.struct("*").alias("document"), F.explode(F.array(
        text_counts(F.col("text")))).alias("counts"))
    return rated.select("document", "counts", fails_base("counts").alias("base_failed"),
                        (~fails_base("counts") & passes("counts", rules)).alias("kept"))


def keep_good_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return rate_documents(documents, rules).where("kept").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return rate_documents(documents).select(
        "document.doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols",
        "counts.n_dup_lines", "counts.n_repeat_words", "base_failed", "kept")
