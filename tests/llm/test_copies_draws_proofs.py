"""Exact copies, draws towards a target and manifest proofs against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from stocklens.llm import dataset_manifest, exact_duplicates, target_resampling
from stocklens.sources.tables import read_table

UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return read_table(spark, small_dir, "documents")


@pytest.fixture(scope="module", params=["stored", "odd"])
def any_documents(request, documents, odd_documents):
    if request.param == "stored":
        return documents
    return odd_documents.withColumnsRenamed({"kept": "lang", "n_words": "n_chars"}).withColumn(
        "source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("é"), F.col("doc_id") % 3)))


@pytest.mark.parametrize("counters", [2, 1024])
def test_copies(any_documents, monkeypatch, counters):
    monkeypatch.setattr(exact_duplicates, "COUNTERS", counters)
    groups = defaultdict(list)
    for row in any_documents.collect():
        groups[digest((row.text or "").translate(UPPER_TO_LOWER))].append(row.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda i: -1 if i is None else i)
        expected.update((i, text, ids[-1], len(ids), at == len(ids) - 1) for at, i in enumerate(ids))
    found = exact_duplicates.group_copies(any_documents).collect()
    assert Counter((r.doc_id, r.digest.hex(), r.keep_id, r.group_size, r.kept) for r in found) == expected
    assert max(map(len, groups.values())) > 1
    left = exact_duplicates.drop_copies(any_documents)
    assert left.columns == any_documents.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(
        r.doc_id for r in found if r.kept)


def test_frequent_texts_are_found_and_bounded(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "COUNTERS", 4)
    rows = spark.range(3000, numPartitions=7).selectExpr(
        "id AS doc_id", "id AS row",
        "CAST(IF(id % 2 = 0, 'hot', CAST(id AS string)) AS binary) AS digest")
    [winner] = exact_duplicates.frequent_winners(rows).collect()
    assert (bytes(winner.digest), winner.winner.doc_id, winner.group_size) == (b"hot", 2998, 1500)


def test_table_of_grams(monkeypatch):
    words = [b"%d" % (i * i % 61) for i in range(500)]
    # With few different hashes, slots depend on the comparison of bytes.
    monkeypatch.setattr(target_resampling, "xxh64_intdigest", lambda gram: len(gram))
    table = target_resampling.GramTable(words, 10_000)
    for word, n in Counter(words).items():
        [slot] = {table.slots[i] for i, w in enumerate(words) if w == word}
        assert table.counts[slot] == n and table.buckets[slot] == crc32(word) % 10_000
    assert target_resampling.GramTable([], 10).counts.sum() == 0
    assert target_resampling.grams_of([b"a", b"b", b"c"], 2) == [b"a", b"b", b"c", b"a b", b"b c"]


def test_draw_towards_a_target(any_documents, spark, small_dir, monkeypatch):
    monkeypatch.setattr(target_resampling, "BATCH_ROWS", 7)
    target = read_table(spark, small_dir, "benchmark")

    def words(text):
        return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").translate(UPPER_TO_LOWER))

    def buckets(texts):
        return Counter(crc32(w.encode()) % 10_000 for t in texts for w in words(t))

    rows = any_documents.collect()
    s, t = buckets(r.text for r in rows), buckets(r.text for r in target.collect())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / (
        (s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    expected, long_enough = Counter(), []
    for row in rows:
        gains = [gain[crc32(w.encode()) % 10_000] for w in words(row.text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(digest(f"2024:{'' if row.doc_id is None else row.doc_id}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected[row.doc_id, len(gains), weight, score] += 1
        if len(gains) >= 20:
            long_enough.append((-score, row.doc_id))
    drawn = sorted(long_enough)[:10 * len(long_enough) // 100]
    found = target_resampling.resample_documents(any_documents, target).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == expected
    ranked = sorted((r["rank"], r.doc_id) for r in found if r["rank"] is not None)
    assert ranked == [(i + 1, doc_id) for i, (_, doc_id) in enumerate(drawn)]


def leaf_of(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests):
    """The root over a list of digests, and the steps (left, right) from each to the root."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + 3] for i in range(0, len(digests), 3)]
        for path, i in zip(paths, places):
            run = runs[i // 3]
            path.append(("".join(run[:i % 3]), "".join(run[i % 3 + 1:])))
        places = [i // 3 for i in places]
        digests = [digest("".join(run)) for run in runs]
    return digests[0], paths


def test_manifest(any_documents):
    rows = any_documents.withColumn("found_text", F.replace("text", F.lit("\n"), F.lit("")))
    groups = defaultdict(list)
    for row in rows.collect():
        groups[row.source].append((leaf_of(row, row.text), leaf_of(row, row.found_text), row.doc_id))
    names = sorted(groups, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[2] is not None, r[2] or 0, r[0]))
        trees[name] = climb([leaf for leaf, _, _ in groups[name]])
    root, tops = climb([trees[name][0] for name in names])
    expected = Counter()
    for name, top in zip(names, tops):
        subroot, paths = trees[name]
        for (leaf, found, doc_id), path in zip(groups[name], paths):
            end, proof = found, ""
            for left, right in path + top:
                end, proof = digest(left + end + right), proof + left + right
            expected[doc_id, leaf, subroot, root, digest(proof), end, end == root] += 1
    assert Counter(map(tuple, dataset_manifest.verify_documents(rows).collect())) == expected
    assert {key[-1] for key in expected} == {True, False}


def test_empty_tables(odd_documents):
    none = odd_documents.limit(0).withColumns({
        "source": F.lit("a"), "lang": F.lit("b"), "n_chars": F.lit(1), "found_text": F.col("text")})
    assert exact_duplicates.group_copies(none).collect() == []
    assert exact_duplicates.drop_copies(none).collect() == []
    assert target_resampling.resample_documents(none, none).collect() == []
    assert dataset_manifest.verify_documents(none).collect() == []
