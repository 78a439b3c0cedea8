"""Stores read back exactly what was written, the delivery parser agrees with a plain Python
parser line by line, and the streams resume without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from txnwatch.operators import features
from txnwatch.operators.staging import stage_transfers
from txnwatch.sources import transfers as tsrc


def multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_convert_to_parquet_round_trip_and_keeps_first_copy(spark, odd, scratch_dir):
    tx = tsrc.read_transfers(spark, f"{odd}/transfers.parquet")
    path = os.path.join(scratch_dir, "transfers")
    stored = tsrc.convert_to_parquet(tx, path)
    assert multiset(stored) == multiset(tx)
    again = tsrc.convert_to_parquet(tx.limit(3), path)
    assert again.count() == tx.count()


def test_exported_features_read_back_unchanged(spark, sf0001, scratch_dir):
    feat = features.account_features(stage_transfers(tsrc.read_transfers(spark, f"{sf0001}/transfers.parquet")))
    path = os.path.join(scratch_dir, "features")
    feat.write.parquet(path)
    back = spark.read.parquet(path)
    assert back.dtypes == feat.dtypes
    assert multiset(back) == multiset(feat)


GOOD_TIME = "%Y/%m/%d %H:%M"
WHOLE = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_parse(line: str):
    """Plain reading of one delivery line: a tuple of typed fields, or None when malformed."""
    line = line[:-1] if line.endswith("\r") else line
    f = line.split(",")
    if len(f) != 11:
        return None
    if not all(WHOLE.fullmatch(f[i]) for i in (1, 3, 10)) or not all(NUMBER.fullmatch(f[i]) for i in (5, 7)):
        return None
    try:
        ts = dt.datetime.strptime(f[0], GOOD_TIME)
    except ValueError:
        return None
    if ts.strftime(GOOD_TIME) != f[0] or int(f[10]) not in (0, 1):
        return None
    return ts, int(f[1]), f[2], int(f[3]), f[4], float(f[5]), f[6], float(f[7]), f[8], f[9], int(f[10])


def test_delivery_parser_agrees_with_python(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/transfer_lines.parquet")
    good, bad = tsrc.parse_transfer_lines(lines)
    raw = lines.toPandas()
    body = raw[(raw["line"].str.rstrip("\r") != tsrc.CSV_HEADER) & (raw["line"].str.rstrip("\r") != "")]
    expected = {int(n): python_parse(l) for n, l in zip(body["line_no"], body["line"])}
    got_good = {r.line_no: tuple(r)[1:] for r in good.collect()}
    got_bad = {r.line_no for r in bad.collect()}
    assert set(got_good) | got_bad == set(expected)
    assert not set(got_good) & got_bad
    assert got_bad == {n for n, v in expected.items() if v is None}
    for n, fields in got_good.items():
        assert fields == expected[n], n
    assert got_bad, "the delivery has malformed lines, so the quarantine must not be empty"


def _split_files(df: pd.DataFrame, folder: str, parts: int) -> list[str]:
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(range(0, len(df), -(-len(df) // parts))):
        p = os.path.join(folder, f"part-{i}.parquet")
        df.iloc[chunk : chunk + -(-len(df) // parts)].to_parquet(p, index=False)
        paths.append(p)
    return paths
