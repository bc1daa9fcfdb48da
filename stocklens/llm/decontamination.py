"""Finding and removing benchmark passages with an FM-index over each shard of the texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocklens.llm.word_hashes import ALPHANUMERIC, hash_words, text_slices
from stocklens.session import map_texts, stored
from stocklens.sources.tables import read_table

# An item matches where this many of its consecutive words occur.
WINDOW = 10
# Tasks hold the phrases of one part of the items at a time, of about this many bytes of text.
PART_BYTES = 1 << 23
# Texts of about this many bytes share an index, as each index is searched for all phrases.
SHARD_BYTES = 1 << 20
# Distance between text positions whose places are stored in the index.
SAMPLE_RATE = 8

SPANS = "array<struct<start:long,end:long>>"


class Phrases(NamedTuple):
    """Word symbols (1 and up) of all phrases by length, and the items each belongs to.

    The items of phrase ``p`` are ``owners[n][1][owners[n][0][p]:owners[n][0][p + 1]]``, numbers
    into ``item_ids``.
    """

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]
    item_ids: list

    @property
    def shortest(self) -> int:
        return min(self.by_length, default=1)

    def items_with(self, length: int, phrase: int) -> list:
        first, owners = self.owners[length]
        return [self.item_ids[i] for i in owners[first[phrase]:first[phrase + 1]]]


def phrases_of(items: list[tuple], window: int = WINDOW) -> Phrases:
    """The windows of ``(item_id, text)`` rows; shorter texts are one phrase of their own.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, compared
    with A-Z lower-cased. Items without words have no phrase.
    """
    parts = [hash_words(part, ALPHANUMERIC)
             for part in text_slices(pa.array([text for _, text in items], pa.string()))]
    hashes = np.concatenate([np.empty(0, np.uint64), *(words.hashes for words in parts)])
    lengths = np.concatenate([np.empty(0, np.int64), *(np.diff(words.first) for words in parts)])
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    symbols = symbols.astype(np.int32) + 1
    item = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(hashes))
    size = np.minimum(lengths, window)[item]
    by_length, owners = {}, {}
    for length in np.unique(size).tolist():
        starts = np.flatnonzero((size == length) & (left >= length))
        phrases, number = np.unique(np.lib.stride_tricks.sliding_window_view(
            symbols, length)[starts], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([number.ravel(), item[starts]], axis=1), axis=0)
        by_length[length] = phrases
        owners[length] = np.searchsorted(pairs[:, 0], np.arange(len(phrases) + 1)), pairs[:, 1]
    return Phrases(vocabulary, by_length, owners, [item_id for item_id, _ in items])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-length or None] = rank[length:] + 1
        keys = rank * (len(rank) + 1) + following
        order = np.argsort(keys, kind="stable")
        steps = np.diff(keys[order]) != 0
        rank[order] = np.concatenate([[0], np.cumsum(steps)])
        if steps.all():
            return order
        length *= 2


class ShardIndex:
    """An FM-index: Burrows-Wheeler transform, wavelet-tree ranks and sampled positions.

    ``symbols`` holds the runs of words to search, each followed by a 0.
    """

    def __init__(self, symbols: np.ndarray):
        # Each 0 gets a rank of its own below all words, which keeps comparisons in a run.
        zeros = symbols == 0
        unique = np.where(zeros, np.cumsum(zeros) - 1, symbols + zeros.sum())
        order = suffix_order(unique)
        self.transform = symbols[order - 1]
        counts = np.bincount(symbols)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        position = np.full(len(order), -1)
        # Runs are never left while walking back, as their first positions are stored too.
        stored = (order % SAMPLE_RATE == 0) | zeros[order - 1]
        position[stored] = order[stored]
        self.position = position
        self.levels = []
        bits, rest = int(len(counts)).bit_length(), self.transform
        for bit in range(bits - 1, -1, -1):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)])))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        self.first_of = np.searchsorted(self._leaf_keys(rest, bits), self._leaf_keys(
            np.arange(len(counts)), bits))

    @staticmethod
    def _leaf_keys(symbols: np.ndarray, bits: int) -> np.ndarray:
        """Symbols with their bits reversed, the order in which the last level holds them."""
        keys = np.zeros_like(symbols)
        for bit in range(bits):
            keys |= ((symbols >> bit) & 1) << (bits - 1 - bit)
        return keys

    def step_back(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each place, where the suffixes that begin with the symbol before it lie."""
        at = places
        for bit, ones in self.levels:
            up = ones[at]
            at = np.where((symbols >> bit) & 1, len(self.transform) - ones[-1] + up, at - up)
        return self.before[symbols] + at - self.first_of[symbols]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, position)`` of every occurrence of equally long phrases."""
        alive = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        low = np.zeros(len(alive), np.int64)
        high = np.full(len(alive), len(self.transform))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[alive, column]
            low, high = self.step_back(symbols, low), self.step_back(symbols, high)
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
        counts = high - low
        number = np.repeat(alive, counts)
        places = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        found = np.full(len(places), -1)
        steps, open_ = 0, np.arange(len(places))
        while len(open_):
            known = self.position[places]
            found[open_[known >= 0]] = known[known >= 0] + steps
            open_, places = open_[known < 0], places[known < 0]
            places = self.step_back(self.transform[places], places)
            steps += 1
        return number, found


class TextHits(NamedTuple):
    """One text's number of words, hit words, matching items, and its runs of hit words as bytes
    and as word numbers, ends exclusive."""

    n_words: int
    n_hit: int
    items: list
    spans: list[tuple[int, int]]
    runs: list[tuple[int, int]]


def find_hits(texts: pa.Array, phrases: Phrases, earlier: list[dict]) -> Iterator[TextHits]:
    """Hits of each text, in order. Each slice of texts is a shard with an index of its own.

    ``earlier`` has the ``items`` and ``runs`` that the phrases of other parts hit in each text;
    they count as well.
    """
    for part in text_slices(texts, SHARD_BYTES):
        words = hash_words(part, ALPHANUMERIC)
        n = len(words.hashes)
        symbols = np.zeros(n, np.int64)
        if len(phrases.vocabulary) and n:
            place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes),
                               len(phrases.vocabulary) - 1)
            symbols = np.where(phrases.vocabulary[place] == words.hashes, place + 1, 0)
        # Words of no phrase and ends of texts cut the words into runs. Runs shorter than the
        # shortest phrase cannot hold one and stay out of the index.
        cut = np.zeros(n + 1, bool)
        cut[words.first] = True
        cut[:-1] |= symbols == 0
        cut[1:] |= symbols == 0
        edges = np.flatnonzero(cut)
        starts, lengths = edges[:-1], np.diff(edges)
        use = (lengths >= phrases.shortest) & (symbols[starts] > 0) if n else lengths > 0
        starts, lengths = starts[use], lengths[use]
        cover = np.zeros(n + 1, np.int64)
        owners: dict[int, set] = {}
        for i, found in enumerate(earlier[part.first:part.last]):
            if found["items"]:
                owners[i] = set(found["items"])
                for run in found["runs"]:
                    cover[words.first[i] + run["start"]] += 1
                    cover[words.first[i] + run["end"]] -= 1
        if len(starts):
            total = np.cumsum(lengths + 1)
            origin = np.arange(total[-1]) + np.repeat(starts - total + lengths + 1, lengths + 1)
            text = symbols[np.minimum(origin, n - 1)]
            text[total - 1] = 0
            index = ShardIndex(text)
            for length, rows in phrases.by_length.items():
                number, position = index.search(rows)
                at = origin[position]
                np.add.at(cover, at, 1)
                np.add.at(cover, at + length, -1)
                document = np.searchsorted(words.first, at, "right") - 1
                for doc, phrase in set(zip(document.tolist(), number.tolist())):
                    owners.setdefault(doc, set()).update(phrases.items_with(length, phrase))
        hit = np.cumsum(cover[:-1]) > 0
        for i in range(part.last - part.first):
            first, last = words.first[i], words.first[i + 1]
            spans, runs = [], []
            if i in owners:
                flags = np.concatenate([[0], hit[first:last].astype(np.int8), [0]])
                change = np.diff(flags)
                begin, end = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
                runs = list(zip(begin.tolist(), end.tolist()))
                spans = list(zip((words.starts[first + begin] - part.offsets[i]).tolist(),
                                 (words.ends[first + end - 1] - part.offsets[i]).tolist()))
            yield TextHits(int(last - first), int(hit[first:last].sum()),
                           sorted(owners.get(i, ())), spans, runs)


def search_items(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(document, text)`` rows with the ``hits`` of all items in each text.

    The items are searched part after part, so that neither tasks nor the driver hold more than
    the phrases of one part. Results between two parts are stored.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = size // PART_BYTES + 1
    items = items.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                       *(F.array().cast(kind).alias(name) for name, kind in (
                           ("items", "array<string>"), ("spans", SPANS), ("runs", SPANS))))
    rows = documents.select("document", "text", nothing.alias("hits"))
    schema = StructType.fromJson(rows.schema.jsonValue())
    for number in range(n_parts):
        if number:
            rows = stored(rows, "passages")
        phrases = items.sparkSession.sparkContext.broadcast(phrases_of(
            [tuple(row) for row in items.where(part == number).collect()], window))
        rows = map_texts(rows, _searcher(phrases), schema)
    return rows


def _searcher(phrases: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that adds the hits of the phrases to those found before."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, before = batch.column("text"), batch.column("hits")
            found = [{**hit._asdict(), **{
                name: [{"start": a, "end": b} for a, b in getattr(hit, name)]
                for name in ("spans", "runs")}}
                for hit in find_hits(text, phrases.value, before.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), text, pa.array(found, before.type)],
                ["document", "text", "hits"])
    return search


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids array<string>, spans)`` per document.

    ``spans`` are the byte ranges, ends exclusive, from the first to the last word of every
    maximal run of hit words. A null or empty text has none; so has a text without words.
    """
    rows = documents.select(F.struct("doc_id").alias("document"), "text")
    return search_items(rows, items, window).select(
        "document.doc_id", "hits.n_words", "hits.n_hit", F.col("hits.items").alias("item_ids"),
        "hits.spans")


def remove_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(document, text)``: each row as it came, with its text without the items' passages.

    The row stays in a struct, so its columns can have any names. A null text stays null.
    """
    # Spans are byte ranges; what lies between them stays.
    data, spans = F.col("text").cast("binary"), F.col("hits.spans")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    begins = F.concat(F.transform(spans, lambda s: s["start"]),
                      F.array(F.octet_length("text").cast("long")))
    kept = F.transform(F.arrays_zip(ends.alias("a"), begins.alias("b")), lambda p: F.substring(
        data, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")).cast("string"))
    rows = documents.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    return search_items(rows, items, window).select("document", F.when(
        F.size(spans) > 0, F.array_join(kept, "")).otherwise(F.col("text")).alias("text"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = find_passages(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
