"""Features as of earlier days equal the features of the transfers before them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from txnwatch.operators import features, history, modeling
from txnwatch.operators.staging import stage_transfers

from .rows import transfer, transfers

START = dt.datetime(2023, 5, 2)


def test_every_row_equals_a_recomputation_from_earlier_transfers(spark):
    rng = random.Random(3)
    rows = [
        transfer(f"a{rng.randrange(5)}", f"a{rng.randrange(7)}", rng.choice([0.1, 20, 20, 5e9, 5e9 + 1]),
                 START + dt.timedelta(hours=rng.randrange(150)), label=int(rng.random() < 0.1),
                 currency=rng.choice(["Euro", "Yen", None]), method=rng.choice(["ACH", "Wire"]))
        for _ in range(120)
    ]
    rows += rows[:10] + [(None, *rows[0][1:]), (*rows[0][:3], None, *rows[0][4:])]
    got = {(r.account_id, r.as_of): r for r in history.features_as_of(stage_transfers(transfers(spark, rows))).collect()}
    whole = [r for r in rows if r[0] and r[3]]
    active = {(f"70:{name}", dt.datetime(r[0].year, r[0].month, r[0].day)) for r in whole for name in (r[2], r[4])}
    assert set(got) == active
    for day in sorted({day for _, day in active}):
        before = stage_transfers(transfers(spark, [r for r in whole if r[0] < day]))
        want = {r.account_id: r for r in modeling.feature_matrix(features.account_features(before)).collect()}
        for account in (a for a, d in active if d == day):
            row = got[account, day]
            labelled = any(r[10] for r in whole if r[0].date() == day.date() and account in (f"70:{r[2]}", f"70:{r[4]}"))
            assert row.label == labelled
            for name in modeling.INPUT_COLUMNS:
                expected = want[account][name] if account in want else (None if "ratio" in name or "avg_daily" in name else 0)
                assert row[name] == (expected if expected is None else pytest.approx(expected, rel=1e-6, abs=1e-6)), (account, day, name)


def test_without_transfers_there_are_no_rows(spark):
    assert history.features_as_of(stage_transfers(transfers(spark, []))).count() == 0
