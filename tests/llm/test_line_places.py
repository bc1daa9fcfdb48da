"""Lines are found by their number of tokens and their leading ones."""

from __future__ import annotations

import re

import pyarrow as pa

from stocklens.llm.line_templates import leaves_of
from stocklens.llm.word_hashes import text_slices

TEXTS = [None, "", "a b\n", "Sign up now\nsign up now\n\nSign up today", "", "\n\n x  y\tz ", "v1 of 20 it",
         "v2 of 3 it\nv of 3 it", "é ü ö\r\n<*> is it", "Sign up now"]


def test_lines_with_equal_leading_tokens_share_a_leaf():
    found = [(part.first + text, line_no, leaf) for part in text_slices(pa.array(TEXTS), 16)
             for text, line_no, leaf in zip(*(column.tolist() for column in leaves_of(part)))]
    expected = []
    for number, text in enumerate(TEXTS):
        for line_no, line in enumerate((text or "").split("\n")):
            tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
            if len(tokens) >= 3:
                leading = ["with digit" if re.search("[0-9]", t) else t for t in tokens[:2]]
                expected.append((number, line_no, (len(tokens), *leading)))
    assert [row[:2] for row in found] == [row[:2] for row in expected]
    pairs = {(a[2], b[2]) for a, b in zip(found, expected)}
    assert len(pairs) == len({leaf for leaf, _ in pairs}) == len({key for _, key in pairs})
