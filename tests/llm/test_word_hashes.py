"""Hashing words takes little memory, however many texts come at once."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from stocklens.llm.near_duplicates import shingle_sets


def test_many_texts_are_hashed_in_little_memory():
    texts = pa.array([f"some words of text {i} " * 50 for i in range(8000)])  # 8 MB or more
    assert texts.nbytes > 8e6
    tracemalloc.start()
    n = sum(len(sets) for sets in shingle_sets(texts, 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == len(texts)
    assert peak < 100e6


def test_a_slice_is_hashed_in_the_memory_of_a_few_texts():
    texts = pa.array([f"some words of text {i} " * 50 for i in range(8000)])
    tracemalloc.start()
    for _ in shingle_sets(texts, 5):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
