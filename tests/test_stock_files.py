"""Delimited stock-file parsing checked line by line against a plain-Python parser."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pandas as pd
import pytest

from stocklens.schema import STOCK_COLUMNS
from stocklens.sources import stock_files as sf
from stocklens.sources.tables import read_stock_lines

DEC = re.compile(r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*")
WHOLE = re.compile(r"\s*[+-]?[0-9]+\s*")


def _dec(t):
    if t is None or not DEC.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _whole(t, bits):
    if t is None or not WHOLE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _date(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _convert(name, t):
    if name in ("open", "close", "low", "high"):
        return _dec(t)
    if name == "volume":
        return _whole(t, 64)
    if name == "year":
        return _whole(t, 32)
    if name == "date":
        return _date(t)
    return t if t else None


def _clean(line):
    return line.removeprefix("﻿").removesuffix("\r")


def reference(pdf: pd.DataFrame):
    """(valid rows, rejected rows, lenient rows) by Python's csv module."""
    valid, bad, lenient = [], [], []
    for path, no, line in pdf.itertuples(index=False):
        sep = ";" if path.endswith(".ssv") else ","
        text = _clean(line)
        if text == "" or text == sep.join(STOCK_COLUMNS):
            continue
        try:
            fields = next(csv.reader([text], delimiter=sep, strict=True))
            ok = len(fields) == 12 and not text.endswith(sep + '"')
        except csv.Error:
            fields, ok = None, False
        loose = next(csv.reader([text], delimiter=sep))
        loose = (loose + [None] * 12)[:12]
        lenient.append((path, no, *[_convert(n, loose[i]) for i, n in enumerate(STOCK_COLUMNS)]))
        if not ok:
            bad.append((path, no, line, "field_count"))
            continue
        typed = [_convert(n, fields[i]) for i, n in enumerate(STOCK_COLUMNS)]
        failed = [n for n in sf.CHECKED_FIELDS if typed[STOCK_COLUMNS.index(n)] is None]
        if failed:
            bad.append((path, no, line, failed[0]))
        else:
            valid.append((path, no, *typed))
    return valid, bad, lenient


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_parsers_match_python_csv(spark, data_root, folder):
    lines = read_stock_lines(spark, str(data_root / folder))
    valid, bad, lenient = reference(lines.toPandas())
    got_valid, got_bad = sf.validate_lines(lines)
    assert _rows(got_valid) == sorted(valid)
    assert _rows(got_bad) == sorted(bad)
    assert _rows(sf.read_lines_lenient(lines)) == sorted(lenient)


def test_every_data_line_is_valid_or_rejected_once(spark, mid_dir):
    lines = read_stock_lines(spark, mid_dir)
    valid, bad = sf.validate_lines(lines)
    data = sf.split_lines(lines)
    assert valid.count() + bad.count() == data.count()
    assert valid.join(bad, ["path", "line_no"]).count() == 0


def test_dialects_quotes_and_dirt(spark):
    # Made-up lines covering each dirty form the files can hold.
    rows = [
        ("a.csv", 1, "﻿ticker,open,close,low,high,volume,date,year,exchange,name,sector,industry"),
        ("a.csv", 2, 'AAA,1,2,0.5,3,10,2010-01-04,2010,X,"A ""B"", C",S,I\r'),
        ("a.csv", 3, "AAA, 1.5,2,0.5,3,10,2010-01-05,2010,X,N,,I"),
        ("a.csv", 4, "AAA,1,abc,0.5,3,10,2010-01-06,2010,X,N,S,I"),
        ("a.csv", 5, "AAA,1,2,0.5,3,1.0,2010-01-06,2010,X,N,S,I"),
        ("a.csv", 6, "AAA,1,2,0.5,3,10,2010/01/06,2010,X,N,S,I"),
        ("a.csv", 7, "AAA,1,2,0.5,3,10,2010-01-06,2010,X,N,S"),
        ("a.csv", 8, 'AAA,1,2,0.5,3,10,2010-01-06,2010,X,"open quote,S,I'),
        ("a.csv", 9, ""),
        ("a.csv", 10, "AAA,1,NaN,0.5,3,99999999999999999999,2010-02-30,2010,X,N,S,I"),
        ("b.ssv", 1, "ticker;open;close;low;high;volume;date;year;exchange;name;sector;industry"),
        ("b.ssv", 2, 'BBB;1;2;0.5;3;3000000000;2010-01-04;2010;X;"A; B";S;I'),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    valid, bad = sf.validate_lines(lines)
    got = {(r.path, r.line_no): r for r in valid.collect()}
    assert got[("a.csv", 2)].name == 'A "B", C'
    assert got[("a.csv", 3)].open == 1.5 and got[("a.csv", 3)].sector is None
    assert got[("b.ssv", 2)].volume == 3_000_000_000 and got[("b.ssv", 2)].name == "A; B"
    reasons = {(r.path, r.line_no): r.reason for r in bad.collect()}
    assert reasons == {
        ("a.csv", 4): "close", ("a.csv", 5): "volume", ("a.csv", 6): "date",
        ("a.csv", 7): "field_count", ("a.csv", 8): "field_count", ("a.csv", 10): "close",
    }
    loose = {(r.path, r.line_no): r for r in sf.read_lines_lenient(lines).collect()}
    assert loose[("a.csv", 8)].name == "open quote,S,I" and loose[("a.csv", 8)].sector is None
    assert loose[("a.csv", 10)].volume is None and loose[("a.csv", 10)].date is None
    assert loose[("a.csv", 7)].industry is None and loose[("a.csv", 7)].sector == "S"
