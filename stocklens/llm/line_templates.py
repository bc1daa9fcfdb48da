"""Dropping boilerplate lines: templates that recur in unrelated documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.near_duplicates import group_documents
from stocklens.llm.text_counts import let, words_of
from stocklens.llm.word_hashes import NON_SPACE, TextSlice, hash_words, mix, text_slices
from stocklens.session import checkpointed, map_texts, stored
from stocklens.sources.tables import read_table

# A line is boilerplate when one of its templates stands in this many unrelated documents.
# Near-duplicates of each other count as one document, however many there are.
MIN_DOCUMENTS = 5
# Shorter lines say too little to be a template.
MIN_TOKENS = 3
# Leading tokens on the way down the tree, and the length from which half a line's tokens
# may vary.
DEPTH = 2
MIN_VARIABLE_TOKENS = 16
# A token varies where it stands in fewer than MIN_DOCUMENTS documents of its leaf, or in less
# than this share of them. Of a shorter line's tokens, two thirds must not vary.
MIN_SHARE = 0.2
# A token with a digit in it.
VARIABLE = r"(?<![^\x20\x09-\x0D])[^0-9\x20\x09-\x0D]*+[0-9][^\x20\x09-\x0D]*"


def token_hashes(line: Column) -> Column:
    """The line's tokens as ``array<bigint>``. Those with a digit all have the same hash."""
    return F.transform(words_of(F.regexp_replace(line, VARIABLE, "<*>")), lambda t: F.xxhash64(t))


def template_keys(tokens: Column) -> Column:
    """The leaves of the template tree that a line reaches, as ``array<bigint>``.

    The tree branches by the number of tokens, then by the ``DEPTH`` leading tokens. Tokens
    with a digit are variable fields everywhere. A leaf holds the remaining tokens; for long
    lines there are two more leaves, which leave the first or the second half of them open.
    """
    n = F.size(tokens)
    half = F.floor((n - DEPTH) / 2).cast("int")

    def leaf(kind: str, start: Column, length: Column) -> Column:
        return F.xxhash64(F.lit(kind), n, F.slice(tokens, 1, DEPTH),
                          F.slice(tokens, start, length))

    exact = leaf("all", F.lit(DEPTH + 1), n)
    return (
        F.when(n >= MIN_VARIABLE_TOKENS, F.array(
            exact, leaf("head", F.lit(DEPTH + 1), half), leaf("tail", half + DEPTH + 1, n)))
        .when(n >= MIN_TOKENS, F.array(exact))
        .otherwise(F.array().cast("array<bigint>"))
    )


def leaves_of(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, line number and leaf of every line with enough tokens, in order."""
    words = hash_words(part, NON_SPACE, fold_case=False)
    breaks = np.flatnonzero(part.data == ord("\n"))
    begins = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    first = np.searchsorted(words.starts, begins)
    n_tokens = np.diff(first, append=len(words.starts))
    enough = n_tokens >= MIN_TOKENS
    begins, first, n_tokens = begins[enough], first[enough], n_tokens[enough]
    text = np.searchsorted(part.offsets, begins, "right") - 1
    line_no = np.searchsorted(breaks, begins) - np.searchsorted(breaks, part.offsets[text])
    digits = np.flatnonzero((part.data >= ord("0")) & (part.data <= ord("9")))
    leaf = n_tokens.astype(np.uint64)
    for token in (first + k for k in range(DEPTH)):
        varies = np.searchsorted(digits, words.starts[token]) < np.searchsorted(
            digits, words.ends[token])
        leaf = mix(leaf + np.where(varies, np.uint64(1), words.hashes[token]))
    return text, line_no, leaf


def _line_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            text, line_no, leaf = leaves_of(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(part.first + text)),
                 pa.array(line_no.astype(np.int32)), pa.array(leaf.view(np.int64))],
                ["doc_id", "line_no", "leaf"])


def line_places(documents: DataFrame) -> DataFrame:
    """``(doc_id, line_no, leaf)`` of every line with enough tokens. ``leaf`` stands for its
    number of tokens and its leading ones, so no text is sent anywhere."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(
        documents.select("doc_id", "text"), _line_places, f"doc_id {kind}, line_no int, leaf long")


def recurring_lines(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines ``(doc_id, line_no, line, leaf)`` whose leaf recurs often enough for a
    template, and the documents ``(doc_id, text)`` that have some. The latter are stored."""
    places = stored(line_places(documents), "places")
    leaves = places.groupBy("leaf").count().where(F.col("count") >= MIN_DOCUMENTS)
    wanted = places.join(leaves, "leaf", "left_semi").groupBy("doc_id").agg(
        F.collect_set(F.struct("line_no", "leaf")).alias("places"))
    chosen = stored(documents.select("doc_id", "text").join(wanted, "doc_id"), "lines")
    found = let(F.split("text", "\n"), lambda lines: F.transform("places", lambda place: F.struct(
        place["line_no"].alias("line_no"), F.get(lines, place["line_no"]).alias("line"),
        place["leaf"].alias("leaf"))))
    return (chosen.select("doc_id", F.inline(found)).where("line IS NOT NULL"),
            chosen.select("doc_id", "text"))


def variable_templates(lines: DataFrame) -> DataFrame:
    """``(doc_id, line_no, template, origin)``: each line with its varying tokens left open.

    ``lines(line_id, doc_id, line_no, tokens, leaf, origin)`` are those of recurring leaves. Each
    token travels as one hash of its leaf, its position and itself.
    """
    sizes = lines.groupBy("leaf", "origin").agg(F.lit(1).alias("one")).groupBy("leaf").agg(
        F.count("one").alias("size"))
    tokens = lines.join(sizes, "leaf").select(
        "line_id", "origin", "size", "leaf", F.posexplode("tokens").alias("at", "token")).select(
        "line_id", "origin", "size", F.xxhash64("leaf", "at", "token").alias("place"))
    # A document's copies count once, so they can't make its own tokens look fixed.
    counts = tokens.groupBy("place", "origin").agg(F.lit(1).alias("one")).groupBy("place").agg(
        F.count("one").alias("n_documents")).where(F.col("n_documents") >= MIN_DOCUMENTS)
    kinds = {"known": F.col("n_documents").isNotNull(),
             "frequent": F.col("n_documents") >= MIN_SHARE * F.col("size")}
    found = tokens.select("line_id", "size", "place").join(counts, "place", "left").groupBy(
        "line_id").agg(F.count(F.lit(1)).alias("n"), *(F.struct(
            F.count(F.when(is_fixed, 1)).alias("n"),
            F.bit_xor(F.when(is_fixed, F.col("place"))).alias("fixed")).alias(kind)
            for kind, is_fixed in kinds.items()))
    needed = F.when(F.col("n") >= MIN_VARIABLE_TOKENS, F.col("n") / 2).otherwise(F.col("n") * 2 / 3)
    open_lines = found.select("line_id", needed.alias("needed"), F.explode(F.array(*kinds)).alias(
        "kept")).where("kept.n >= needed").select("line_id", "kept.fixed")
    return open_lines.join(lines.drop("tokens"), "line_id").select(
        "doc_id", "line_no", F.xxhash64("leaf", "fixed").alias("template"), "origin")


def template_occurrences(documents: DataFrame) -> DataFrame:
    """``(doc_id, line_no, template, origin)`` for every template that may recur.

    ``origin`` is the same for documents that are near-duplicates of each other.
    """
    lines, chosen = recurring_lines(documents)
    origins = group_documents(chosen).groupBy("doc_id").agg(F.min("component_id").alias("origin"))
    placed = checkpointed(lines.withColumn("tokens", token_hashes(F.col("line"))).drop("line").join(
        origins, "doc_id").withColumn("line_id", F.monotonically_increasing_id()))
    return placed.select("doc_id", "line_no", F.explode(template_keys(F.col("tokens"))).alias(
        "template"), "origin").unionByName(variable_templates(placed))


def recurring_templates(occurrences: DataFrame) -> DataFrame:
    """``(template, n_documents)`` of the templates that count as boilerplate."""
    # Counting by origin first keeps a template of very many lines out of a single task.
    by_origin = occurrences.groupBy("template", "origin").count()
    return by_origin.groupBy("template").agg(F.count(F.lit(1)).alias("n_documents")).where(
        F.col("n_documents") >= MIN_DOCUMENTS)


def boilerplate_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, drop)``: the sorted line numbers, from 0, to drop from each document.

    Documents without such lines have no row; neither have documents without a doc_id.
    """
    occurrences = stored(
        template_occurrences(documents.where("doc_id IS NOT NULL")), "occurrences")
    # Stored on its own, so that Spark can split the occurrences of a very common template.
    recurring = checkpointed(recurring_templates(occurrences).select("template"))
    return occurrences.join(recurring, "template", "left_semi").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("drop"))


def drop_boilerplate(documents: DataFrame) -> DataFrame:
    """``(document, n_lines, n_dropped, text)``: each row as it came, with its cleaned text.

    The row stays in a struct, so its columns can have any names. Texts without boilerplate
    stay as they are; a null text stays null.
    """
    drops = boilerplate_lines(documents).select(F.col("doc_id").alias("drop_id"), "drop")
    rows = documents.select(F.struct("*").alias("document"))
    joined = rows.join(drops, rows["document.doc_id"] == drops["drop_id"], "left")
    lines = F.split(F.col("document.text"), "\n")
    return joined.select(
        "document",
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("drop").isNull(), F.col("document.text")).otherwise(F.array_join(F.filter(
            lines, lambda line, i: ~F.array_contains("drop", i)), "\n")).alias("text"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many lines that dropped."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_boilerplate(documents).select("document.doc_id", "n_lines", "n_dropped", "text")
