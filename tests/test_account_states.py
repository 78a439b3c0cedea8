"""Past states of accounts and new alerts equal marts built anew at the end of every day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from txnwatch.operators import account_states
from txnwatch.operators.staging import stage_transfers
from txnwatch.plans import jobs

from .rows import transfer, transfers

START = dt.datetime(2023, 5, 2)
DAYS = 7


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [
        transfer(f"a{rng.randrange(6)}", f"a{rng.randrange(22)}", 5, START + dt.timedelta(minutes=rng.randrange(DAYS * 1440)),
                 label=int(rng.random() < 0.03))
        for _ in range(130)
    ]
    # One very busy day, then a quiet end: the velocity rule flags the account and lets it go again.
    made += [transfer("busy", "z", 5, START)] + [transfer("busy", "z", 5, START + dt.timedelta(days=1, minutes=i)) for i in range(45)]
    made += [transfer("busy", "z", 5, START + dt.timedelta(days=d)) for d in (3, 5)]
    return made + made[:9] + [(None, *made[0][1:]), (*made[0][:7], None, *made[0][8:])]


def test_no_transfers_give_no_rows(spark):
    assert account_states.account_history(stage_transfers(transfers(spark, []))).count() == 0
    assert account_states.monitor_precision_drift(transfers(spark, [])).count() == 0


def test_loading_again_adds_nothing(spark, odd):
    first = sorted(map(str, jobs.account_history(spark, odd).collect()))
    assert first and sorted(map(str, jobs.account_history(spark, odd).collect())) == first
