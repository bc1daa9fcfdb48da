"""Made-up documents with every kind of odd row, shared by the tests of text operators."""

from __future__ import annotations

import pytest

LONG = " ".join(f"word{i * i % 977}" for i in range(30_000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, very long and repeated texts, a row twice, a null id, and columns
    whose names the operators use themselves."""
    prose = "The ferry left the harbour at six and came back with the evening tide. "
    texts = [None, "", " \n\t ", "one", "one two three", prose, prose * 8, prose * 8, LONG,
             LONG + " end", "naïve café ΣΑΣ 日本語 \x00 ￿ token=abcdefgh1234",
             "<|endoftext|> ### $$$\n\n###", "\n".join([prose] * 3)]
    rows = [(i, t, "en", i) for i, t in enumerate(texts)] + [(5, prose, "en", 5), (None, prose, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")
    for name in ("id", "bucket", "chunk", "part", "document", "token_ids", "drop"):
        df = df.withColumn(name, df["doc_id"])
    return df.checkpoint()
