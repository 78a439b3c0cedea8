"""Input drift against hand-worked rows and a plain Python version."""

from __future__ import annotations

import random

import pytest

from txnwatch.operators.drift import input_drift


def _matrix(spark, rows):
    return spark.createDataFrame(rows, "account_id string, a double, b bigint")


def test_drift_of_few_rows(spark):
    baseline = _matrix(spark, [("x", 1.0, None), ("y", 2.0, None), ("z", None, None)])
    current = _matrix(spark, [("x", 2.0, 5), ("w", 3.0, 7)])
    got = {r.feature: tuple(r)[1:] for r in input_drift(baseline, current, ["a", "b"]).collect()}
    assert got == {"a": (2, 2, 1.5, 2.5, 0.5), "b": (0, 2, None, 6.0, None)}


def test_drift_matches_a_plain_version(spark):
    rng = random.Random(5)
    old = [(str(i), float(rng.randrange(40)), rng.randrange(9)) for i in range(300)]
    new = [(str(i), float(rng.randrange(60)), rng.randrange(9)) for i in range(200)]
    share = lambda rows, column, x: sum(r[column] <= x for r in rows) / len(rows)
    expected = [max(abs(share(old, c, x) - share(new, c, x)) for x in range(60)) for c in (1, 2)]
    forth = {r.feature: r.drift for r in input_drift(_matrix(spark, old), _matrix(spark, new), ["a", "b"]).collect()}
    back = {r.feature: r.drift for r in input_drift(_matrix(spark, new), _matrix(spark, old), ["a", "b"]).collect()}
    assert [forth["a"], forth["b"]] == pytest.approx(expected) == [back["a"], back["b"]]


def test_equal_and_empty_periods(spark):
    rows = _matrix(spark, [("x", 1.0, 3), ("y", 4.0, 3)])
    assert {r.drift for r in input_drift(rows, rows, ["a", "b"]).collect()} == {0.0}
    assert {r.drift for r in input_drift(rows, rows.limit(0), ["a", "b"]).collect()} == {None}
