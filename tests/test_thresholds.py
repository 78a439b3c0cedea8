"""The frontier of thresholds equals a test of every pair."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from txnwatch.operators import thresholds

from .rows import T0, transfer, transfers


def _frontier(rows):
    """Every pair of thresholds tried on every sender's windows."""
    points, truth = {}, {r[2] for r in rows if r[10]}
    for r in rows:
        window = [o for o in rows if o[2] == r[2] and r[0] - dt.timedelta(days=5) <= o[0] <= r[0]]
        points.setdefault(r[2], []).append((len({o[4] for o in window}), round(sum(o[7] for o in window), 2)))
    counts, amounts = ({p[i] for ps in points.values() for p in ps} for i in (0, 1))
    best = {}
    for d in range(1, max(counts) + 1):
        for m in amounts:
            flagged = {a for a, ps in points.items() if any(p[0] >= d and p[1] >= m for p in ps)}
            if hits := len(flagged & truth):
                key = (hits / len(flagged), hits / len(truth))
                best[key] = max(best.get(key, ()), (d, m, hits, len(flagged)))
    beaten = {k for k in best for o in best if o != k and o[0] >= k[0] and o[1] >= k[1]}
    return {(h, f, *k, d, m) for k, (d, m, h, f) in best.items() if k not in beaten}


@pytest.mark.parametrize("ranges", [1000, 3])
@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_test_of_every_pair(spark, monkeypatch, seed, ranges):
    monkeypatch.setattr(thresholds, "HIT_RANGES", ranges)
    rng = random.Random(seed)
    rows = [
        transfer(f"s{rng.randrange(14)}", f"r{rng.randrange(9)}", rng.choice([10, 10, 25.5, 300]),
                 T0 + dt.timedelta(hours=rng.randrange(300)), label=int(rng.random() < 0.09))
        for _ in range(110)
    ]
    got = [tuple(r) for r in thresholds.rule_threshold_frontier(transfers(spark, rows)).collect()]
    want = _frontier(rows)
    assert len(got) == len(want) and set(got) == want


def test_without_labelled_transfers_there_is_no_row(spark):
    assert thresholds.rule_threshold_frontier(transfers(spark, [transfer("a", "b", 5)])).count() == 0
    assert thresholds.rule_threshold_frontier(transfers(spark, [])).count() == 0
