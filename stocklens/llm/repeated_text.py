"""Removing long strings that occur twice or more, by difference-cover sampled names.

A string's name is a hash made from the names of its three thirds. Two equal windows of
``WINDOW`` bytes always have a pair of equally placed positions that both belong to a
difference cover, so the names of these few positions are sorted first. Where a sampled name
repeats, the name of all windows around it settles the inside of long copies at once. Only
the windows near the ends of copies are named one by one, merged into the order and compared
with their neighbours.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.word_hashes import mix, text_slices
from stocklens.session import checkpointed
from stocklens.sources.tables import read_table

WINDOW = 200
# Every remainder of 91 is the difference of two members of this set.
COVER, PERIOD = (0, 1, 3, 9, 27, 49, 56, 61, 77, 81), 91
# Sampled names cover 81 = 3^4 bytes, and lie inside the window wherever it starts.
NAME = 81

# Texts are handled in chunks, and names sorted in parts, of about these sizes.
CHUNK_BYTES = 1 << 22
PART_NAMES = 1 << 21
# Sampled names only select windows, so within a part half of their bits will do.
SAMPLE = np.dtype("u4")
CONTEXT = np.dtype([("sample", "u4"), ("name", "u8")])
FULL_NAME = np.dtype("u8")

_FACTORS = mix(np.arange(1, 6, dtype=np.uint64)) | np.uint64(1)


class Chunk:
    """The texts of one chunk in a fixed order, with the names of their strings."""

    def __init__(self, rows: pa.Table):
        rows = rows.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), (
            "text", "ascending")]).combine_chunks()
        self.doc_ids = rows.column("doc_id")
        self.part = next(text_slices(rows.column("text").chunk(0), max_bytes=1 << 62))
        sizes = np.diff(self.part.offsets)
        self.place = np.arange(len(self.part.data)) - np.repeat(self.part.offsets[:-1], sizes)
        self.left = np.repeat(sizes, sizes) - self.place

    @cached_property
    def names(self) -> np.ndarray:
        """The name of the ``NAME`` bytes from each position on."""
        names, width = self.part.data.astype(np.uint64), 1
        while width < NAME:
            size = max(len(names) - 2 * width, 0)
            names = sum(names[k * width:k * width + size] * _FACTORS[k] for k in range(3))
            names = (names ^ (names >> np.uint64(29))) * _FACTORS[1]
            width *= 3
        return names

    @cached_property
    def samples(self) -> np.ndarray:
        """Positions that belong to the difference cover, counted from each text's start."""
        member = np.zeros(PERIOD, bool)
        member[list(COVER)] = True
        return np.flatnonzero(member[self.place % PERIOD] & (self.left >= NAME))

    def sampled_names(self) -> np.ndarray:
        return mix(self.names[self.samples])

    def contexts(self, samples: np.ndarray) -> np.ndarray:
        """One name for all windows that a sampled position may stand for, cut at text ends."""
        first = np.maximum(1 - PERIOD, -self.place[samples])
        last = np.minimum(WINDOW - NAME, self.left[samples] - NAME)
        total = (first * WINDOW + last).astype(np.uint64) * _FACTORS[4]
        for k in range(4):  # overlapping strings from the first byte to the last
            total += self.names[samples + np.minimum(first + k * NAME, last)] * _FACTORS[k]
        return mix(total)

    def windows(self, samples: np.ndarray) -> np.ndarray:
        """Starts of the windows that one of the sampled positions stands for."""
        marks = np.zeros(len(self.place) + PERIOD + 1, np.int32)
        marks[samples + 1] = 1
        seen = np.cumsum(marks)
        return np.flatnonzero((seen[PERIOD:-1] > seen[:-PERIOD - 1]) & (self.left >= WINDOW))

    def window_names(self, starts: np.ndarray) -> np.ndarray:
        ends = (0, NAME, WINDOW - NAME)  # three overlapping strings make up the window
        return mix(sum(self.names[starts + end] * f for end, f in zip(ends, _FACTORS)))


def _short(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(32)).astype(SAMPLE)


class Deal:
    """A chunk's distinct names, dealt over parts; each part compares names of all chunks.

    However often a chunk repeats a name, it sends it once. ``keys`` choose the part.
    """

    def __init__(self, names: np.ndarray, parts: int, keys: np.ndarray | None = None):
        self.names, self.first, self.inverse, self.counts = np.unique(
            names, return_index=True, return_inverse=True, return_counts=True)
        self.keys = self.names if keys is None else keys[self.first]
        part = (self.keys % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(part, kind="stable")
        self.parts, self.starts = np.unique(part[self.order], return_index=True)

    def rows(self, chunk: int, values: np.ndarray) -> pa.Table:
        """One row of bytes for each part that some of the ``values``, one a name, belong to."""
        blobs = [b.tobytes() for b in np.split(values[self.order], self.starts[1:])]
        return pa.table({
            "chunk": pa.array([chunk] * len(self.parts), pa.int64()),
            "part": pa.array(self.parts, pa.int64()),
            "data": pa.array(blobs[:len(self.parts)], pa.binary())})

    def marks(self, flags: pa.Table, step: str) -> np.ndarray:
        """The parts' answers of one step, one for each distinct name."""
        rows = flags.filter(pc.equal(flags.column("step"), step)).sort_by("part")
        found = np.zeros(len(self.names), bool)
        if len(found):
            sizes = np.diff([*self.starts, len(found)])
            found[self.order] = np.concatenate([
                np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=n).astype(bool)
                for bits, n in zip(rows.column("data"), sizes)])
        return found

    def repeated(self, flags: pa.Table, step: str) -> np.ndarray:
        """Whether each of the names given at first occurs again, in this chunk or another."""
        return (self.marks(flags, step) | (self.counts > 1))[self.inverse]


def _repeats(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names equal another one, and which equal an earlier one."""
    order = np.argsort(names, kind="stable")
    equal = names[order][1:] == names[order][:-1]
    later = np.zeros(len(names), bool)
    later[order[1:]] = equal
    repeated = later.copy()
    repeated[order[:-1]] |= equal
    return repeated, later


def _judge_contexts(values: np.ndarray) -> dict[str, np.ndarray]:
    """Repeated contexts settle all of their windows. One of each is still compared window by
    window where its sampled string also stands in a context of its own."""
    repeated, later = _repeats(values["name"])
    alone = np.unique(values["sample"][~repeated])
    return {"contexts": repeated, "open": ~later & np.isin(values["sample"], alone)}


def _judge(kind: np.dtype, judge: Callable[[np.ndarray], dict[str, np.ndarray]],
           ) -> Callable[[pa.Table], pa.Table]:
    """Compare one part's values and return the answers to the chunks that sent them."""
    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        blobs = [np.frombuffer(b.as_py(), kind) for b in rows.column("data")]
        ends = np.cumsum([len(b) for b in blobs])[:-1]
        return pa.concat_tables(pa.table({
            "chunk": rows.column("chunk"), "part": rows.column("part"),
            "step": pa.array([step] * len(blobs), pa.string()),
            "data": pa.array([np.packbits(f).tobytes() for f in np.split(found, ends)], pa.binary()),
        }) for step, found in judge(np.concatenate(blobs)).items())

    return answer


_DEALT = "chunk long, part long, data binary"
_FLAGS = "chunk long, part long, step string, data binary"


def find_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept_sha256)`` per document.

    ``spans`` are the maximal byte ranges, ends exclusive, covered by strings of ``WINDOW``
    bytes that also start anywhere else, in the same or another document. ``kept_sha256``
    is the digest of the other bytes. A null text counts as empty. Names are compared as
    64-bit hashes.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, parts = size // CHUNK_BYTES + 1, size // (8 * PART_NAMES) + 1
    texts = documents.select("doc_id", "text", F.pmod(
        F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk")).repartition("chunk").persist()

    def sampled(rows: pa.Table) -> pa.Table:
        deal = Deal(Chunk(rows).sampled_names(), parts)
        return deal.rows(rows.column("chunk")[0].as_py(), _short(deal.names))

    def in_context(chunk: Chunk, flags: pa.Table) -> tuple[np.ndarray, Deal]:
        names = chunk.sampled_names()
        again = Deal(names, parts).repeated(flags, "samples")
        samples = chunk.samples[again]
        return samples, Deal(chunk.contexts(samples), parts, names[again])

    def contexts(rows: pa.Table, flags: pa.Table) -> pa.Table:
        _, deal = in_context(Chunk(rows), flags)
        values = np.empty(len(deal.names), CONTEXT)
        values["sample"], values["name"] = _short(deal.keys), deal.names
        return deal.rows(rows.column("chunk")[0].as_py(), values)

    def candidates(rows: pa.Table, flags: pa.Table) -> pa.Table:
        chunk = Chunk(rows)
        samples, deal = in_context(chunk, flags)
        starts = chunk.windows(samples[deal.first[deal.marks(flags, "open")]])
        windows = Deal(chunk.window_names(starts), parts)
        return windows.rows(rows.column("chunk")[0].as_py(), windows.names)

    kind = documents.schema["doc_id"].dataType.simpleString()

    def covered(rows: pa.Table, flags: pa.Table) -> pa.Table:
        chunk = Chunk(rows)
        samples, deal = in_context(chunk, flags)
        settled = chunk.windows(samples[deal.repeated(flags, "contexts")])
        starts = chunk.windows(samples[deal.first[deal.marks(flags, "open")]])
        starts = starts[Deal(chunk.window_names(starts), parts).repeated(flags, "windows")]
        starts = np.union1d(settled, starts)
        edges = np.zeros(len(chunk.place) + 1, np.int32)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW, -1)
        removed = np.cumsum(edges[:-1]) > 0
        spans, digests = [], []
        for first, last in zip(chunk.part.offsets[:-1], chunk.part.offsets[1:]):
            own = removed[first:last]
            change = np.flatnonzero(np.diff(np.concatenate([[0], own.astype(np.int8), [0]])))
            spans.append([{"start": a, "end": b} for a, b in change.reshape(-1, 2).tolist()])
            digests.append(sha256(chunk.part.data[first:last][~own].tobytes()).hexdigest())
        return pa.table({
            "doc_id": chunk.doc_ids, "n_bytes": pa.array(np.diff(chunk.part.offsets), pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept_sha256": pa.array(digests, pa.string())})

    by_chunk = texts.groupBy("chunk")

    def answers(dealt: DataFrame, kind: np.dtype, judge: Callable) -> DataFrame:
        return checkpointed(dealt.groupBy("part").applyInArrow(_judge(kind, judge), _FLAGS))

    flags = answers(by_chunk.applyInArrow(sampled, _DEALT), SAMPLE,
                    lambda names: {"samples": _repeats(names)[0]})
    flags = flags.unionByName(answers(
        by_chunk.cogroup(flags.groupBy("chunk")).applyInArrow(contexts, _DEALT),
        CONTEXT, _judge_contexts))
    flags = flags.unionByName(answers(
        by_chunk.cogroup(flags.groupBy("chunk")).applyInArrow(candidates, _DEALT),
        FULL_NAME, lambda names: {"windows": _repeats(names)[0]}))
    found = checkpointed(by_chunk.cogroup(flags.groupBy("chunk")).applyInArrow(
        covered, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, "
                 "kept_sha256 string"))
    texts.unpersist()
    return found


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated text of 200 bytes or more."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
        .alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
