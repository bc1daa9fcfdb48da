"""Groups of near-duplicate documents by MinHash with tensored tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.word_hashes import (
    NON_SPACE, distinct, hash_words, mix, text_slices, window_hashes,
)
from stocklens.operators.graph import connected_components
from stocklens.session import checkpointed, map_texts, stored
from stocklens.sources.tables import read_table

# Two sides of COLLECTIONS keys of HASHES minhashes each. Every pair of a left and a right key
# is a table, so 60 minhashes serve 100 tables of six. A pair of similarity 0.8 shares a table
# with probability 0.998, one of 0.5 with 0.08.
COLLECTIONS = 10
HASHES = 3
MIN_SIMILARITY_PERCENT = 80
# Larger buckets are compared in blocks of about this many texts, each pair of blocks by itself.
BLOCK = 512
# Outlines of so many pairs are compared at a time.
PAIRS_AT_ONCE = 1 << 15
# Up to so many hashes of document ids are sent to every task; more of them are joined by a shuffle.
MOST_SENT = 1 << 21

_SEEDS = mix(np.arange(1, 2 * COLLECTIONS * HASHES + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """Per slice of texts: each text's sorted distinct shingle hashes.

    Words are runs of characters other than ASCII white space, compared with A-Z lower-cased.
    A text with fewer than ``width`` words has all of them as one shingle; a text without
    words has an empty set.
    """
    for part in text_slices(texts):
        words = hash_words(part, NON_SPACE)
        windows = window_hashes(words.hashes, width)
        sets = []
        for first, last in zip(words.first[:-1], words.first[1:]):
            n = int(last - first)
            if n >= width:
                sets.append(distinct(windows[first:last - width + 1]))
            else:
                sets.append(window_hashes(words.hashes[first:last], n) + np.uint64(n)
                            if n else np.empty(0, np.uint64))
        yield sets


def table_halves(sets: list[np.ndarray]) -> np.ndarray:
    """The left and right keys of non-empty sets, one row of ``2 * COLLECTIONS`` per set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    together = np.concatenate(sets)
    keys = np.zeros((len(sets), 2 * COLLECTIONS), np.uint64)
    scrambled, high = np.empty_like(together), np.empty_like(together)
    for i, seed in enumerate(_SEEDS):
        # Sets hold mixed hashes, so an odd multiplier and a shift order them anew.
        np.bitwise_xor(together, seed, out=scrambled)
        np.multiply(scrambled, seed | np.uint64(1), out=scrambled)
        np.right_shift(scrambled, np.uint64(32), out=high)
        np.bitwise_xor(scrambled, high, out=scrambled)
        lowest = np.minimum.reduceat(scrambled, starts)
        keys[:, i // HASHES] = mix(keys[:, i // HASHES] + lowest)
    return keys


def outline(shingles: np.ndarray) -> bytes:
    """How many of the sorted hashes fall into each of 256 equal ranges, 255 at most."""
    counts = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column("text"), width):
                full = [s for s in sets if len(s)]
                keys = iter(table_halves(full).view(np.int64) if full else ())
                ids = batch.column("doc_id").slice(at, len(sets))
                at += len(sets)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(map(len, sets), pa.int64()),
                    pa.array([f"{s.sum():x}.{mix(s).sum():x}" if len(s) else None for s in sets],
                             pa.string()),
                    pa.array([next(keys) if len(s) else None for s in sets],
                             pa.list_(pa.int64())),
                    pa.array([outline(s) if len(s) else None for s in sets], pa.binary()),
                ], ["doc_id", "n_shingles", "content", "halves", "outline"])

    return sketch


def _pack(width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column("text"), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(sets)),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])
                at += len(sets)

    return pack


def may_be_similar(left: np.ndarray, right: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Which pairs of outlines leave the required similarity possible.

    Two sets of ``total`` hashes share at most the smaller count of each range; a full count
    sets no limit.
    """
    shared = np.minimum(left, right)
    most = shared.sum(axis=1, dtype=np.int64)
    return (100 * most >= MIN_SIMILARITY_PERCENT * (total - most)) | (shared == 255).any(axis=1)


def _outlines(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 256)


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the pairs whose outlines rule out the required similarity."""
    for batch in batches:
        keep = may_be_similar(*(_outlines(batch.column(name)) for name in (
            "left_outline", "right_outline")), batch.column("total").to_numpy())
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each cell's outsiders with its members, for rows sorted by cell."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        cells = table.column("cell").to_numpy()
        # The last cell may go on in the next batch.
        done = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        rest = table.slice(done)
        yield from _cell_pairs(table.slice(0, done))
    if rest is not None:
        yield from _cell_pairs(rest)


def _cell_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if not len(table):
        return
    table = table.combine_chunks()
    cells, text, group, size, outsider, in_largest = (table.column(name).to_numpy() for name in (
        "cell", "text", "group", "n_shingles", "outsider", "in_largest"))
    outlines, ids = _outlines(table.column("outline")), table.column("id").combine_chunks()
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    found, n_found = [], 0
    for first, last in zip(starts, [*starts[1:], len(cells)]):
        role = outsider[first:last]
        a, b = first + np.flatnonzero(role), first + np.flatnonzero(~role)
        small = np.minimum(size[a][:, None], size[b])
        large = np.maximum(size[a][:, None], size[b])
        i, j = np.nonzero((group[a][:, None] != group[b])
                          & (in_largest[b] | (text[a][:, None] < text[b]))
                          & (100 * small >= MIN_SIMILARITY_PERCENT * large))
        found.append((a[i], b[j]))
        n_found += len(i)
        if n_found >= PAIRS_AT_ONCE or last == len(cells):
            left, right = (np.concatenate(side) for side in zip(*found))
            for at in range(0, len(left), PAIRS_AT_ONCE):
                x, y = left[at:at + PAIRS_AT_ONCE], right[at:at + PAIRS_AT_ONCE]
                keep = may_be_similar(outlines[x], outlines[y], size[x] + size[y])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(x[keep])), ids.take(pa.array(y[keep]))], ["a", "b"])
            found, n_found = [], 0


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left_set"), batch.column("right_set")):
            a = np.frombuffer(left.as_py(), np.uint64)
            b = np.frombuffer(right.as_py(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= MIN_SIMILARITY_PERCENT * (len(a) + len(b) - both))
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """``(bucket, id, first, last)`` for every text and every table bucket that it shares.

    ``sketches(id, halves)`` holds one row for each different text; ``first`` and ``last``
    are the bucket's smallest and largest id.
    """
    sides = sketches.select("id", F.posexplode(F.slice(
        "halves", 1, COLLECTIONS)).alias("i", "left"), "halves")
    entries = sides.select("id", "i", "left", F.posexplode(F.slice(
        "halves", COLLECTIONS + 1, COLLECTIONS)).alias("j", "right")).select(
        "id", F.xxhash64("i", "left", "j", "right").alias("bucket"))
    leaders = entries.groupBy("bucket").agg(
        F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return entries.join(leaders, "bucket")


def leader_pairs(buckets: DataFrame) -> DataFrame:
    """``(src, dst)``: each text with the first and last text of every bucket it is in."""
    return buckets.select(
        "id", F.explode(F.array("first", "last")).alias("leader")).where("id <> leader").select(
        F.least("id", "leader").alias("src"), F.greatest("id", "leader").alias("dst")).distinct()


def pairs_between_groups(buckets: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """``(src, dst)``: all pairs of texts that share a bucket but no group of
    ``groups(id, component)``, except those that ``sketches(id, n_shingles, outline)`` rule out.

    Members of a bucket's largest group are paired only with the texts outside of it, so a
    bucket full of linked texts yields few pairs or none. Of buckets with the same members one
    is compared. Large buckets are cut into cells, which any task can compare.
    """
    placed = buckets.select("bucket", "id").join(groups, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = (
        placed.groupBy("bucket", "component").agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
        .groupBy("bucket").agg(
            F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"),
            F.count(F.lit(1)).alias("groups"), F.bit_xor("members").alias("members"))
        .where("groups > 1").groupBy("members", "n").agg(
            F.min(F.struct("bucket", "largest")).alias("one"))
        .select("one.bucket", F.col("one.largest.component").alias("largest"),
                F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
                F.ceil((F.col("n") - F.col("one.largest.n")) / BLOCK).cast("int")
                .alias("outside_blocks")))

    def cells(own: str, others: str, key: tuple[str, str]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(others) - 1), lambda k: F.xxhash64(
            "bucket", *(k.cast("long") if part == "k" else F.pmod("text", own) for part in key)))

    def roles(outsider: bool, found: Column) -> Column:
        return F.transform(found, lambda cell: F.struct(
            cell.alias("cell"), F.lit(outsider).alias("outsider")))

    members = placed.join(mixed, "bucket").select(
        "*", F.xxhash64("id").alias("text"), (F.col("component") == F.col("largest"))
        .alias("in_largest"))
    as_member = roles(False, cells("blocks", "outside_blocks", ("k", "own")))
    as_outsider = roles(True, cells("outside_blocks", "blocks", ("own", "k")))
    dealt = members.select(
        "id", "text", F.xxhash64("component").alias("group"), "in_largest",
        F.inline(F.when(F.col("in_largest"), as_member).otherwise(
            F.concat(as_member, as_outsider))))
    kind = sketches.schema["id"].dataType.simpleString()
    return (
        dealt.join(sketches.select("id", "n_shingles", "outline"), "id")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_compare_cells, f"a {kind}, b {kind}")
        .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())


def plausible_pairs(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``(src, dst)`` pairs that sizes and outlines of their sets leave possible."""
    left, right = (
        sketches.select(F.col("id").alias(end), F.col("n_shingles").alias(f"{side}_size"),
                        F.col("outline").alias(f"{side}_outline"))
        for end, side in (("src", "left"), ("dst", "right")))
    small, large = (f("left_size", "right_size") for f in (F.least, F.greatest))
    kind = sketches.schema["id"].dataType.simpleString()
    return (
        pairs.join(left, "src").join(right, "dst")
        .where(100 * small >= MIN_SIMILARITY_PERCENT * large)
        .select("src", "dst", "left_outline", "right_outline",
                (F.col("left_size") + F.col("right_size")).alias("total"))
        .mapInArrow(_plausible, f"src {kind}, dst {kind}")
    )


def similar_pairs(documents: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The ``(src, dst)`` pairs whose whole texts have similar enough shingle sets."""
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id"))
    needed = checkpointed(ends.select(F.xxhash64("doc_id").alias("key")).distinct())
    if needed.count() <= MOST_SENT:
        needed = F.broadcast(needed)  # so that only texts in pairs are shuffled
    kind = documents.schema["doc_id"].dataType.simpleString()
    # Texts whose doc_id merely has the same hash find no pair below.
    found = documents.join(
        needed, F.xxhash64(documents["doc_id"]) == needed["key"], "left_semi"
    ).dropDuplicates(["doc_id"]).select("doc_id", "text")
    sets = map_texts(found, _pack(width), f"id {kind}, shingles binary")
    return (
        pairs.join(sets.toDF("dst", "right_set"), "dst").join(sets.toDF("src", "left_set"), "src")
        .mapInArrow(_similar, f"src {kind}, dst {kind}")
    )


def group_documents(documents: DataFrame, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per document.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity
    of 0.8 or more. ``component_id`` is the smallest doc_id reachable over links, and only
    that document is kept. Texts without words are linked with nothing. Documents without a
    doc_id are linked only with equal texts.
    """
    texts = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    sketches = checkpointed(map_texts(texts, _sketch(width), (
        f"doc_id {kind}, n_shingles long, content string, halves array<long>, "
        "outline binary")))
    # Equal sets are one node of the graph, however many copies there are.
    nodes = checkpointed(sketches.where("content IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("halves").alias("halves"), F.first("outline").alias("outline")))
    known = nodes.where("id IS NOT NULL")

    def links(likely: DataFrame) -> DataFrame:
        return checkpointed(similar_pairs(texts, checkpointed(likely), width))

    # Links to the leaders of buckets join most texts; the rest is compared between groups.
    buckets = stored(shared_buckets(known), "buckets")
    first = checkpointed(connected_components(links(
        plausible_pairs(known, leader_pairs(buckets)))).select(
        F.col("node").alias("id"), "component"))
    between = links(pairs_between_groups(buckets, first, known))
    for end in ("src", "dst"):
        between = between.join(first.withColumnRenamed("id", end), end, "left").withColumn(
            end, F.coalesce("component", end)).drop("component")
    merged = connected_components(between).select(
        F.col("node").alias("component"), F.col("component").alias("merged"))
    groups = (
        nodes.select("content", "id").join(first, "id", "left")
        .select("content", F.coalesce("component", "id").alias("component"))
        .join(merged, "component", "left")
        .select("content", F.coalesce("merged", "component").alias("component")))
    own = F.coalesce(F.col("component"), F.col("doc_id"))
    return sketches.join(groups, "content", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"),
        F.col("doc_id").eqNullSafe(own).alias("kept"))


def keep_one_of_each_group(documents: DataFrame, width: int = 5) -> DataFrame:
    """The documents without those that nearly equal one of a smaller doc_id.

    Documents without a doc_id stay.
    """
    copies = group_documents(documents, width).where("NOT kept").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, compared by four-word shingles."""
    return group_documents(read_table(spark, data_dir, "documents"), width=4)
