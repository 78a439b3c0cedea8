"""Merged daily summaries equal the activity computed from the transfers themselves."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from txnwatch.operators.activity import activity_between, daily_activity
from txnwatch.operators.staging import stage_transfers

from .rows import transfer, transfers

START = dt.datetime(2023, 5, 2, 12)


def test_any_period_is_merged_from_its_days(spark):
    day = dt.timedelta(days=1)
    rows = [transfer("payer", f"r{i % 60}", 10 + i, START + (i % 5) * day) for i in range(200)]
    rows += [transfer("busy", f"x{i}", 1, START + (i % 5) * day) for i in range(4000)]
    rows += [transfer("r1", "payer", 7, START + 2 * day)] * 2 + [(None, *rows[0][1:])]
    parts = [daily_activity(stage_transfers(transfers(spark, part))) for part in (rows[1500:], rows[:1500])]
    daily = parts[0].unionByName(parts[1]).persist()
    for first, last in ((0, 4), (1, 2), (9, 9)):
        period = [r for r in rows if r[0] and START + first * day <= r[0] <= START + last * day]
        sent, received = defaultdict(list), defaultdict(list)
        for r in period:
            sent[f"70:{r[2]}"].append((r[7], r[4]))
            received[f"70:{r[4]}"].append((r[7], r[2]))
        got = activity_between(daily, (START + first * day).date(), (START + last * day).date()).collect()
        assert {r.account_id for r in got} == sent.keys() | received.keys() and len(got) == len({*sent, *received})
        for r in got:
            for side, (n, amount, largest, partners) in (
                (sent, (r.txn_sent, r.amount_sent, r.max_sent, r.destinations)),
                (received, (r.txn_received, r.amount_received, r.max_received, r.sources)),
            ):
                own = side.get(r.account_id, [])
                assert (n, amount, largest) == (len(own), pytest.approx(sum(a for a, _ in own)), max((a for a, _ in own), default=0))
                exact = len({p for _, p in own})
                assert abs(partners - exact) <= (1 if exact < 100 else 0.1 * exact)
    daily.unpersist()
