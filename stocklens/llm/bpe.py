"""Byte-pair encoding by an automaton compiled from the vocabulary's merges."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from stocklens.session import map_texts
from stocklens.sources.tables import read_table

# Encoded words and transitions are remembered up to this many letters and entries per Python
# worker, then forgotten together.
REMEMBERED_LETTERS = 1 << 20
REMEMBERED_TRANSITIONS = 1 << 18
# Texts are encoded in batches of this many rows, which bounds a task's memory.
BATCH_ROWS = 256

# Characters after the Latin blocks. Without them, lower-casing is all there is to normalize.
LATIN_END = 0x180
BEYOND_LATIN = re.compile(f"[^\0-{chr(LATIN_END - 1)}]").search


class MergeAutomaton:
    """A deterministic automaton over tokens that accepts exactly the BPE encodings.

    It starts as one state that reads any base symbol. Each merge ``left right -> joined``
    is one gadget: the state behind ``left`` is replaced by a copy that no longer reads
    ``right``, ``joined`` can be read wherever ``left`` can, and leads where ``right`` did.
    The state behind an arc depends only on the arc's label, so a state is the history of
    its removed arcs, shared with the states that it was copied from.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.vocabulary, self.suffix = vocabulary, suffix
        self.halves: dict[str, tuple[str, str]] = {}
        self.made_at: dict[str, int] = {}
        self.state: dict[str, tuple | None] = {}
        for step, (left, right) in enumerate(merges):
            joined = left + right
            self.halves[joined], self.made_at[joined] = (left, right), step
            self.state[joined] = self.state.get(right)
            self.state[left] = (right, step, self.state.get(left))
        self.longest = max(map(len, vocabulary), default=0)
        self._removed: dict[str, dict[str, int]] = {}
        self._transitions: dict[tuple[str, str], bool] = {}

    def _removed_arcs(self, token: str) -> dict[str, int]:
        """The arcs that the state behind ``token`` has lost, with the step of each loss."""
        removed = self._removed.get(token)
        if removed is None:
            removed = self._removed[token] = {}
            node = self.state.get(token)
            while node:
                removed[node[0]] = node[1]  # from the latest loss to the earliest, which counts
                node = node[2]
        return removed

    def _has_arc(self, before: str, token: str, until: int) -> bool:
        """Whether the state behind ``before`` read ``token`` after merge ``until``."""
        removed = self._removed_arcs(before)
        while removed.get(token, until + 1) > until:
            if token not in self.halves:
                return True
            # This arc was copied from that of its left half when the two were merged.
            until = self.made_at[token]
            token = self.halves[token][0]
        return False

    def reads(self, before: str, token: str) -> bool:
        """The transition table: may ``token`` follow ``before``? ``""`` is the start."""
        found = self._transitions.get((before, token))
        if found is None:
            if before:
                found = self.reads("", token) and self._has_arc(before, token, len(self.made_at))
            elif token in self.halves:
                # A merge adds its arc only if its right half could still follow its left.
                left, right = self.halves[token]
                found = (self.reads("", left) and self.reads("", right)
                         and self._has_arc(left, right, self.made_at[token] - 1))
            else:
                found = token in self.vocabulary
            self._transitions[before, token] = found
        return found

    def encode(self, symbols: str) -> list[str]:
        """The labels on the only accepted path that spells ``symbols`` and the suffix.

        Every prefix has one accepted path at most, so a position from which no arc leads on
        is never tried again.
        """
        path: list[str] = []
        starts: list[int] = []
        dead: set[int] = set()
        size = len(symbols)
        at, end, before = 0, min(size, self.longest), ""
        if len(self._transitions) > REMEMBERED_TRANSITIONS:
            self._transitions.clear()
            self._removed.clear()
        while at < size:
            while end > at:
                token = symbols[at:end] if end < size else symbols[at:] + self.suffix
                if token in self.vocabulary and end not in dead and self.reads(before, token):
                    path.append(token)
                    starts.append(at)
                    at, end, before = end, min(size, end + self.longest), token
                    break
                end -= 1
            else:
                if not path:
                    raise ValueError(f"the vocabulary lacks a base symbol of {symbols!r}")
                dead.add(at)
                path.pop()
                end, at = at - 1, starts.pop()
                before = path[-1] if path else ""
        return path


class WordEncoder:
    """Encodes and decodes texts with a tokenizer file of byte-level BPE with word ends.

    Words that occur again are remembered. Texts in Latin letters are cut into
    words here; others by the file's own normalizer and splitter, which know every script.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        library = Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str
        self.pre_tokenize = library.pre_tokenizer.pre_tokenize_str
        self.automaton = MergeAutomaton(
            model["vocab"], [tuple(merge) for merge in model["merges"]],
            model["end_of_word_suffix"])
        self.special = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.labels = {i: label for label, i in (model["vocab"] | self.special).items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind in (r"\p{L}", r"\p{N}", r"\s"):
            # Spelled out for the Latin blocks, the classes suit the faster engine.
            pattern = pattern.replace(kind, "".join(
                re.escape(c) for c in map(chr, range(LATIN_END)) if regex.match(kind, c)))
        self.find_words = re.compile(pattern).findall
        self.byte_symbols = _byte_symbols()
        self.known: dict[str, list[int]] = {}
        self.known_letters = 0

    def _encode_word(self, word: str, symbols: str) -> list[int]:
        ids = [self.automaton.vocabulary[t] for t in self.automaton.encode(symbols)]
        self.known_letters += len(word)
        if self.known_letters > REMEMBERED_LETTERS:
            self.known.clear()
            self.known_letters = len(word)
        self.known[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; strings of special tokens become those tokens."""
        ids: list[int] = []
        known = self.known.get
        for piece in self.split_special(text):
            if piece in self.special:
                ids.append(self.special[piece])
            elif not BEYOND_LATIN(piece):
                for word in self.find_words(piece.lower()):
                    ids += known(word) or self._encode_word(word, "".join(
                        map(self.byte_symbols.__getitem__, word.encode())))
            else:
                for symbols, _ in self.pre_tokenize(self.normalize(piece)):
                    key = "\0" + symbols  # bytes are spelled differently here
                    ids += known(key) or self._encode_word(key, symbols)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The labels of the ids' arcs, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


def _byte_symbols() -> list[str]:
    """One printable character per byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


Columns = Callable[[WordEncoder, list[str]], dict[str, pa.Array]]


def _encoder(definition: str, cache: dict = {}) -> WordEncoder:
    """The worker's encoder for this tokenizer, compiled once per Python process."""
    if definition not in cache:
        cache.clear()
        cache[definition] = WordEncoder(definition)
    return cache[definition]


def _encoded(rows: DataFrame, tokenizer_path: str, columns: Columns,
             schema: StructType | str) -> DataFrame:
    """Map ``rows(key, text)`` to ``key`` and the arrays that ``columns(encoder, texts)`` makes."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                made = columns(encoder, [t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *made.values()], [part.schema.names[0], *made])

    return map_texts(rows, encode, schema)


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(document, token_ids array<int>)``: each row as it came, with its text's tokens.

    The row stays in a struct, so its columns can have any names. A null or empty text has
    an empty array.
    """
    def columns(encoder: WordEncoder, texts: list[str]) -> dict[str, pa.Array]:
        return {"token_ids": pa.array(map(encoder.encode, texts), pa.list_(pa.int32()))}

    rows = documents.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    schema = StructType(rows.schema.fields[:1]).add("token_ids", ArrayType(IntegerType()))
    return _encoded(rows, tokenizer_path, columns, schema)


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of each text, encoded and decoded.

    The first digest covers the ids as little-endian unsigned 32-bit integers, the second
    the decoded text.
    """
    def columns(encoder: WordEncoder, texts: list[str]) -> dict[str, pa.Array]:
        ids = [encoder.encode(text) for text in texts]
        return {
            "n_tokens": pa.array(map(len, ids), pa.int64()),
            "ids_sha256": pa.array(sha256(np.array(i, "<u4")).hexdigest() for i in ids),
            "decoded_sha256": pa.array(
                sha256(encoder.decode(i).encode()).hexdigest() for i in ids),
        }

    return _encoded(documents.select("doc_id", "text"), tokenizer_path, columns,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of all documents, with the word-level tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(read_table(spark, data_dir, "documents"), path)
