"""Preparing the documents table for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, in the
columns of the documents table; the last one adds their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.bpe import encode_documents
from stocklens.llm.decontamination import remove_passages
from stocklens.llm.line_templates import drop_boilerplate
from stocklens.llm.near_duplicates import keep_one_of_each_group
from stocklens.llm.quality_rules import keep_good_documents
from stocklens.session import new_work_path
from stocklens.sources.tables import read_table


def _with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``document`` structs as rows again, with ``text`` in place of their own text.

    Documents that lost all of their words go; ``n_chars`` follows the new text.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    emptied = ~F.col("text").eqNullSafe(F.col("document.text")) & (F.trim("text") == "")
    return rows.where(~F.coalesce(emptied, F.lit(False))).select(*(
        new.get(name, F.col("document").getField(name)).alias(name) for name in columns))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines whose templates recur in unrelated documents."""
    return _with_text(drop_boilerplate(docs), docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _with_text(remove_passages(docs, benchmark), docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the tokens of their texts in ``token_ids``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, path).select("document.*", "token_ids")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = new_work_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
