"""Every operator gives each odd row one defined result and works on an empty table."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from stocklens.llm import (
    bpe, decontamination, line_templates, near_duplicates, page_text, quality_rules,
    repeated_text, secret_scan, selection_scores, sharding,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(rows, name="doc_id"):
    return Counter(r[name] for r in rows)


@pytest.mark.parametrize("apply", [
    lambda d, items: repeated_text.find_repeats(d),
    lambda d, items: near_duplicates.group_documents(d),
    lambda d, items: selection_scores.score_documents(d, d),
    lambda d, items: decontamination.find_passages(d, items),
    lambda d, items: sharding.shard_documents(d, [1.0, 2.0]),
    lambda d, items: secret_scan.scan_documents(d, secret_scan.train_ratios(
        secret_scan.labelled_words(d))),
    lambda d, items: bpe.token_digests(d, TOKENIZER),
], ids=["repeats", "groups", "scores", "passages", "shards", "secrets", "tokens"])
def test_one_row_for_each_document(odd_documents, apply):
    items = odd_documents.selectExpr("doc_id AS item_id", "text").where("doc_id <= 5")
    expected = _ids(odd_documents.collect())
    assert _ids(apply(odd_documents, items).collect()) == expected
    assert apply(odd_documents.limit(0), items.limit(0)).collect() == []


@pytest.mark.parametrize("apply", [
    quality_rules.rate_documents, line_templates.drop_boilerplate,
    lambda d: bpe.encode_documents(d, TOKENIZER),
    lambda d: decontamination.remove_passages(d, d.selectExpr("doc_id AS item_id", "text")),
], ids=["quality", "lines", "tokens", "passages"])
def test_rows_keep_their_own_columns(odd_documents, apply):
    rows = [r["document"] for r in apply(odd_documents).collect()]
    assert sorted(map(str, rows)) == sorted(map(str, odd_documents.collect()))
    assert apply(odd_documents.limit(0)).collect() == []


def test_pages_of_any_kind_have_a_text(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>a<script>x"), (None, "u", "<div " * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert found[1] == found[2] == found[None] == "" and len(found) == 4
    assert page_text.extract_pages(pages.limit(0)).collect() == []


def test_stages_take_odd_rows_and_keep_the_columns(spark, odd_documents, small_dir):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_documents, small_dir).columns == odd_documents.columns, name
        stage(spark, odd_documents, small_dir).collect()
        assert stage(spark, odd_documents.limit(0), small_dir).collect() == []


def test_only_texts_in_pairs_are_shuffled(spark):
    words = " ".join(f"word{i}" for i in range(40))
    texts = spark.createDataFrame(
        [(1, words), (2, words + " end"), (3, "other " * 9), (4, None)], "doc_id long, text string")
    found = near_duplicates.similar_pairs(
        texts, spark.createDataFrame([(1, 2), (1, 3), (2, 4)], "src long, dst long"), 5)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    semi_joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines()
                  if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)
