"""Scoring documents by how much better a target language model predicts them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.repeated_text import Deal
from stocklens.llm.word_hashes import NON_SPACE, hash_words, mix, text_slices
from stocklens.session import checkpointed
from stocklens.sources.tables import read_table

# How many counts the word model is worth when a word pair is rare.
PRIOR = 4.0
# Texts are scored in chunks, and n-grams counted in parts, of about this many bytes of text.
CHUNK_BYTES = PART_BYTES = 1 << 23

# Most counts are small, so they are sent packed.
_CODEC = "zstd"
_PAIR = np.uint64(1 << 63)
# The word before a text's first one.
_START = np.uint64(0)


def _names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of each text's start, of all words and of all word pairs; the place of the word
    before each word among the first two; and how many words each text has.

    Names are 63-bit hashes, and the highest bit tells pairs from words. A text's first word is
    paired with its start.
    """
    words, before, n_words, at = [], [], [], 0
    for part in text_slices(texts):
        found = hash_words(part, NON_SPACE)
        n_words.append(np.diff(found.first))
        # A start goes before the words of every text that has some.
        starts = found.first[:-1][n_words[-1] > 0]
        words.append(np.insert(found.hashes >> np.uint64(1), starts, _START))
        own = np.ones(len(words[-1]), bool)
        own[starts + np.arange(len(starts))] = False
        before.append(at + np.flatnonzero(own) - 1)
        at += len(own)
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    singles, places = np.concatenate(words), np.concatenate(before)
    pairs = mix(singles[places] * np.uint64(3) + singles[places + 1]) | _PAIR
    return np.concatenate([singles, pairs]), places, np.concatenate(n_words)


def _pack(names: np.ndarray) -> bytes:
    """Sorted names as their compressed differences, whose high bytes are mostly zero."""
    steps = np.diff(names, prepend=np.uint64(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), _CODEC, asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(data, 8 * n, _CODEC), np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(8, n).T).view(np.uint64).ravel(), dtype=np.uint64)


def _unpack_counts(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 16 * n, _CODEC), np.int64).reshape(2, n)


def _pack_counts(counts: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(counts).tobytes(), _CODEC, asbytes=True)


_DEALT = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("size", pa.int64()),
                    ("names", pa.binary()), ("counts", pa.binary())])


def _dealt(chunk: int, names: np.ndarray, of_target: np.ndarray, parts: int) -> pa.Table:
    """A chunk's different names with their numbers in target texts and in all texts, one row
    for each part that counts some of them."""
    deal = Deal(names, parts)
    counts = np.stack([np.bincount(deal.inverse[of_target], minlength=len(deal.names)), deal.counts])
    places = np.split(deal.order, deal.starts[1:])
    return pa.table([
        [chunk] * len(deal.parts), deal.parts, [len(p) for p in places],
        [_pack(deal.names[p]) for p in places], [_pack_counts(counts[:, p]) for p in places],
    ], schema=_DEALT)


def _count_part(rows: pa.Table) -> pa.Table:
    """Add up one part's n-grams and answer each chunk with their counts in both models.

    One more row, without a chunk, holds the part's numbers of target words, of all words and
    of different words.
    """
    sizes = rows.column("size").to_pylist()
    blobs, counts = (list(map(unpack, rows.column(name).to_pylist(), sizes)) for name, unpack in (
        ("names", _unpack), ("counts", _unpack_counts)))
    names, inverse = np.unique(np.concatenate(blobs), return_inverse=True)
    totals = np.zeros((2, len(names)), np.int64)
    for total, n in zip(totals, np.concatenate(counts, axis=1)):
        np.add.at(total, inverse, n)
    word = (names < _PAIR) & (names != _START)
    chunks, data = [None], [np.array([*totals[:, word].sum(axis=1), word.sum()], np.int64).tobytes()]
    for chunk, places in zip(rows.column("chunk").to_pylist(), np.split(inverse, np.cumsum(sizes)[:-1])):
        chunks.append(chunk)
        data.append(_pack_counts(totals[:, places]))
    return pa.table({"chunk": pa.array(chunks, pa.int64()),
                     "part": pa.array([rows.column("part")[0].as_py()] * len(chunks), pa.int64()),
                     "data": pa.array(data, pa.binary())})


def _losses(counts: np.ndarray, places: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Negative log-probability of each word after the word before it."""
    pairs = counts[len(counts) - len(places):]
    word = (counts[places + 1] + 1.0) / (total + vocabulary + 1.0)
    return -np.log((pairs + PRIOR * word) / (counts[places] + PRIOR))


def score_documents(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, target_loss, background_loss, score)`` per document.

    The target model counts the documents that ``target(doc_id)`` names, the background model
    all ``documents``. Losses are means per word in nats; ``score`` is the target's minus the
    background's, so the documents most like the target have the lowest scores. Texts without
    words, null or empty ones among them, have null losses and scores.

    Every word and word pair has a count of its own. A chunk of texts sends each of its n-grams
    once to the part that counts it, however frequent it is, and gets the totals back. Texts
    are shuffled once; the names of target documents come to them.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, parts = size // CHUNK_BYTES + 1, size // PART_BYTES + 1

    def chunk_of(*key: Column | str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(chunks))

    # Hashes skip nulls, so only texts without a doc_id go by their text.
    without_id = F.when(F.col("doc_id").isNull(), F.col("text"))
    texts = documents.select("doc_id", "text", chunk_of("doc_id", without_id).alias(
        "chunk")).repartition("chunk").persist()
    named = target.select(F.col("doc_id").alias("wanted_id")).withColumn(
        "wanted_chunk", chunk_of("wanted_id"))

    def count_chunk(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _DEALT.empty_table()
        names, _, n = _names(rows.column("text").combine_chunks())
        chosen = pc.is_in(rows.column("doc_id"), wanted.column("wanted_id").drop_null()).to_numpy()
        of_target = np.concatenate([np.repeat(chosen, n + (n > 0)), np.repeat(chosen, n)])
        return _dealt(rows.column("chunk")[0].as_py(), names, of_target, parts)

    by_chunk = texts.groupBy("chunk")
    counts = checkpointed(
        by_chunk.cogroup(named.groupBy("wanted_chunk")).applyInArrow(
            count_chunk, "chunk long, part long, size long, names binary, counts binary")
        .groupBy("part").applyInArrow(_count_part, "chunk long, part long, data binary"))
    # One short row for each part.
    target_words, all_words, vocabulary = (int(n) for n in np.sum([
        np.frombuffer(row.data, np.int64) for row in counts.where("chunk IS NULL").collect()]
        or [[0, 0, 0]], axis=0))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        names, places, n = _names(rows.column("text").combine_chunks())
        deal = Deal(names, parts)
        found = np.zeros((2, len(deal.names)), np.int64)
        if len(deal.names):
            sizes = np.diff([*deal.starts, len(deal.names)]).tolist()
            found[:, deal.order] = np.concatenate(list(map(
                _unpack_counts, answers.sort_by("part").column("data").to_pylist(), sizes)), axis=1)
        ends = np.cumsum(n)
        means = []
        for model, total in enumerate((target_words, all_words)):
            sums = np.concatenate([[0.0], np.cumsum(_losses(
                found[model, deal.inverse], places, total, vocabulary))])
            means.append((sums[ends] - sums[ends - n]) / np.maximum(n, 1))
        return pa.table({
            "doc_id": rows.column("doc_id"), "n_words": pa.array(n, pa.int64()),
            **{name: pa.array(v, mask=n == 0) for name, v in zip(
                ("target_loss", "background_loss", "score"), (*means, means[0] - means[1]))}})

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = checkpointed(by_chunk.cogroup(counts.where("chunk IS NOT NULL").groupBy("chunk"))
                          .applyInArrow(score, (
        f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double")))
    texts.unpersist()
    return scored


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored against those labelled as good and not toxic."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return score_documents(read_table(spark, data_dir, "documents"), good)
