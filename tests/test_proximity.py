"""Closeness to known accounts equals the exact solution of its equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from txnwatch.operators import proximity
from txnwatch.operators.staging import stage_transfers

from .rows import transfer, transfers


def _scores(spark, rows):
    found = proximity.risk_by_proximity(stage_transfers(transfers(spark, rows))).collect()
    assert len({r.account_id for r in found}) == len(found)
    return {r.account_id.removeprefix("70:"): r for r in found}


def _exact(rows):
    names = sorted({r[c] for r in rows for c in (2, 4)})
    at = {name: i for i, name in enumerate(names)}
    near = np.zeros((len(names), len(names)))
    for r in rows:
        if r[2] != r[4]:
            near[at[r[2]], at[r[4]]] = near[at[r[4]], at[r[2]]] = 1
    near[np.diag_indices(len(names))] = near.sum(0) == 0
    known = np.zeros(len(names))
    known[[at[r[c]] for r in rows if r[10] for c in (2, 4)]] = 1
    solved = np.linalg.solve(np.eye(len(names)) - 0.85 * near / near.sum(0), 0.15 * known / known.sum())
    return {name: (known[i] == 1, near[i].sum(), solved[i]) for name, i in at.items()}


@pytest.mark.parametrize("block", [100_000, 2])
def test_equals_a_dense_solution(spark, monkeypatch, block):
    monkeypatch.setattr(proximity, "NEIGHBOUR_BLOCK", block)
    rng = random.Random(4)
    rows = [transfer(f"a{rng.randrange(12)}", f"a{rng.randrange(25)}", 5, label=int(rng.random() < 0.08)) for _ in range(40)]
    rows += [transfer("hub", f"a{i}", 5) for i in range(20)] + rows[:5]
    rows += [transfer("self", "self", 5, label=1), transfer("alone", "alone", 5), transfer("x", "y", 5)]
    rows += [transfer(f"c{i}", f"c{i + 1}", 5) for i in range(12)] + [transfer("c0", "a0", 5)]  # a long way from any known one
    got, want = _scores(spark, rows), _exact(rows)
    assert set(got) == set(want)
    for name, (is_known, neighbours, score) in want.items():
        assert (got[name].is_known, got[name].neighbours) == (is_known, neighbours)
        assert got[name].score == pytest.approx(score, rel=0.01, abs=0), name
    assert got["alone"].score == got["x"].score == 0


def test_without_known_accounts_all_scores_are_zero(spark):
    assert {name: r.score for name, r in _scores(spark, [transfer("a", "b", 5)]).items()} == {"a": 0, "b": 0}
    assert _scores(spark, []) == {}


def test_far_accounts_are_exact_after_few_waves(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(proximity, "stored_once", lambda df, keep=proximity.stored_once: stored.append(1) or keep(df))
    rng = random.Random(7)
    rows = [transfer(f"a{rng.randrange(40)}", f"a{rng.randrange(40)}", 5, label=int(i < 2)) for i in range(70)]
    rows += [transfer(f"c{i}", f"c{i + 1}", 5) for i in range(15)] + [transfer("c0", "a0", 5)]
    got, want = _scores(spark, rows), _exact(rows)
    for name, (_, _, score) in want.items():
        assert got[name].score == pytest.approx(score, rel=0.0051, abs=0), name
    assert len(stored) < 40
