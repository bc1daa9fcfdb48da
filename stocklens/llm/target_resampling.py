"""Drawing documents that resemble a target corpus, by importance weights of hashed n-grams."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stocklens.session import checkpointed
from stocklens.sources.tables import read_table

N_BUCKETS = 10_000
MAX_N = 1
SEED = 2024
# Only documents of this many words are drawn, and this percentage of them.
MIN_WORDS = 20
DRAWN_PERCENT = 10
# Texts that share one table of n-grams, which bounds a task's memory.
BATCH_ROWS = 128

# Words of UTF-8 text in lower case: letters, digits and everything beyond ASCII.
find_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def grams_of(words: list[bytes], max_n: int) -> list[bytes]:
    """All runs of 1 to ``max_n`` consecutive words, joined by spaces."""
    grams = list(words)
    for n in range(2, max_n + 1):
        grams += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return grams


class GramTable:
    """An open-addressed hash table of the n-grams of one batch.

    ``slots`` holds the slot of each occurrence; ``buckets`` and ``counts`` hold the bucket and
    the number of occurrences of the n-gram in each slot. Slots are found by 64-bit hash with
    linear probing. N-grams share a slot only if their bytes are equal.
    """

    def __init__(self, grams: list[bytes], n_buckets: int):
        hashes = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
        texts = np.empty(len(grams), object)
        texts[:] = grams
        size = 1 << (2 * len(grams)).bit_length()
        self.slots = (hashes & np.uint64(size - 1)).astype(np.int64)
        holders = np.full(size, -1)
        waiting = np.arange(len(grams))
        while waiting.size:
            # Equal n-grams move on together, so they always end in the same slot.
            at = self.slots[waiting]
            free = holders[at] < 0
            holders[at[free]] = waiting[free]
            found = holders[at]
            same = hashes[found] == hashes[waiting]
            same[same] = texts[found[same]] == texts[waiting[same]]
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        used = np.flatnonzero(holders >= 0)
        self.buckets = np.zeros(size, np.int64)
        self.buckets[used] = [crc32(gram) % n_buckets for gram in texts[holders[used]]]
        self.counts = np.bincount(self.slots, minlength=size)


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Small parts of the batches with the words of each text, the last column."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            yield part, [find_words((text or b"").lower()) for text in part.columns[-1].to_pylist()]


def bucket_counts(rows: DataFrame, n_buckets: int = N_BUCKETS, max_n: int = MAX_N) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.

    Every task adds up its own texts, and ``n_buckets`` sums reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for _, texts in _word_lists(batches):
            table = GramTable([g for words in texts for g in grams_of(words, max_n)], n_buckets)
            np.add.at(total, table.buckets, table.counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(n_buckets, np.int64)
    for row in rows.select(F.col("text").cast("binary")).mapInArrow(
            count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def learn_gains(documents: DataFrame, target: DataFrame, n_buckets: int = N_BUCKETS,
                max_n: int = MAX_N) -> list[int]:
    """Per bucket, 1000 times the log of how much likelier its n-grams are in ``target`` texts
    than in all ``documents``, rounded down. Every bucket counts once more than it occurs."""
    source = [int(n) for n in bucket_counts(documents, n_buckets, max_n)]
    wanted = [int(n) for n in bucket_counts(target, n_buckets, max_n)]
    in_source, in_target = sum(source) + n_buckets, sum(wanted) + n_buckets
    return [math.floor(1000 * math.log((t + 1) * in_source / ((s + 1) * in_target)))
            for s, t in zip(source, wanted)]


def weigh_documents(documents: DataFrame, gains: list[int], max_n: int = MAX_N) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the mean gain of a text's n-grams, rounded
    down. Texts without words, null ones included, weigh 0."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains)
        for part, texts in _word_lists(batches):
            grams = [grams_of(words, max_n) for words in texts]
            sizes = np.array([len(g) for g in grams])
            table = GramTable([g for text in grams for g in text], len(gains))
            sums = np.concatenate([[0], np.cumsum(gain[table.buckets][table.slots])])
            ends = np.cumsum(sizes)
            weights = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(w) for w in texts], pa.int64()), pa.array(sizes),
                 pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a standard Gumbel number, rounded down, drawn from a hash of seed and id.

    Taking the highest sums of log weight and such noise draws without replacement in
    proportion to the weights."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def rank_highest(scored: DataFrame, percent: int = DRAWN_PERCENT,
                 min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the highest ``percent`` of the scores of documents with
    ``min_words`` words, ties by doc_id; null for the others.

    Documents are counted per score first, so each score's documents are numbered on their
    own. Scores are whole thousandths of a logarithm: some ten thousand different ones,
    whatever the number of documents.
    """
    long_enough = F.col("n_words") >= min_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    by_score = scored.where(long_enough).groupBy("score").count().select(
        "score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("n_higher"),
        F.floor(F.sum("count").over(everything) * percent / 100).alias("n_drawn"))
    drawn_scores = by_score.where("n_higher < n_drawn")
    within = Window.partitionBy("score", long_enough).orderBy("doc_id")
    place = F.col("n_higher") + F.row_number().over(within)
    return scored.join(drawn_scores, "score", "left").withColumn("place", place).select(
        *scored.columns,
        F.when(long_enough & (F.col("place") <= F.col("n_drawn")), F.col("place")).alias("rank"))


def resample_documents(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` per row of ``documents``; those
    with a rank are the draw. ``target(text)`` shows what the draw should resemble."""
    weighed = weigh_documents(documents, learn_gains(documents, target))
    return rank_highest(checkpointed(weighed.withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id")))))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their weights towards the benchmark's texts, and the ranks of those
    that are drawn."""
    drawn = resample_documents(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
