"""Hashing the words of whole batches of UTF-8 texts with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
# Hashing takes many times a slice's size, which should fit the processor's cache.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256, dtype=np.uint64) + 1
_LOWER = _BYTES.copy()
_LOWER[65:91] += 32


class TextSlice(NamedTuple):
    """Texts ``first`` to ``last - 1`` of a batch: their bytes and ``len + 1`` offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hashes and byte spans of a slice's words; text i has words ``first[i]:first[i+1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Split an Arrow string array into slices of whole texts; nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        fit = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(first + 1, fit), len(texts))
        yield TextSlice(first, last, data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
        first = last


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the inclusive ``ranges``."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


#: Everything but ASCII white space.
NON_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values, in less time than ``np.unique`` takes for short arrays."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """The first ``n`` powers; those that slices of usual size need are computed once."""
    powers = known.get(base)
    if powers is None or n > len(powers):
        powers = np.full(max(n, SLICE_BYTES), base, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers)
        if len(powers) == SLICE_BYTES:
            known[base] = powers
    return powers[:n]


def hash_words(part: TextSlice, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """Words are maximal runs of ``word_bytes`` within a text, hashed with A-Z lower-cased
    unless ``fold_case`` is false.

    Equal words have equal 64-bit hashes wherever they stand.
    """
    inside = word_bytes[part.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = part.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Prefix sums of byte * base^position; dividing by base^start leaves the word's own hash.
    sums = np.zeros(len(inside) + 1, np.uint64)
    values = (_LOWER if fold_case else _BYTES)[part.data]
    np.cumsum(values * _powers(_BASE, len(inside)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(inside))
    hashes = mix((sums[stops] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, stops, np.searchsorted(starts, part.offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each ``width`` consecutive word hashes; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)
