"""Misspelt currencies are found and repaired as by comparing every pair of texts."""

from __future__ import annotations

import random

from txnwatch.operators.currencies import misspelt_currencies, with_repaired_currencies
from txnwatch.plans import jobs
from txnwatch.schema import ACCEPTED_CURRENCIES

from .rows import transfer, transfers


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _near(value):
    ranked = sorted((_edits(value.strip().lower(), name.lower()), name) for name in ACCEPTED_CURRENCIES)
    return ranked[0][0], ranked[0][1] if ranked[0][0] <= 2 and ranked[0][0] < ranked[1][0] else None


def test_every_near_spelling_is_found(spark):
    rng = random.Random(8)
    values = ["EURO", "usd", "", " Yen  ", "Yeuan", "Yean", "Yuen", "Rupe", "Rube", "\U0001f4b6uro", "x" * 5000]
    for name in ACCEPTED_CURRENCIES:
        for _ in range(4):
            text = list(name)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = rng.choice(["", "e", "u"])
            values.append("".join(text))
    rows = [transfer("a", "b", i, currency=value) for i, value in enumerate([*values, "EURO", "Euro", None])]
    tx = transfers(spark, rows)
    got = {(r.column_name, r.value): r[2:] for r in misspelt_currencies(tx).collect()}
    wrong = [v for v in [*values, "EURO"] if v not in ACCEPTED_CURRENCIES]
    assert got == {(c, v): (wrong.count(v), *_near(v)) for v in wrong for c in ("payment_currency", "receiving_currency")}
    want = [(*r[:6], c, r[7], c, *r[9:]) for r in rows for c in [r[6] if r[6] is None or r[6] in ACCEPTED_CURRENCIES else _near(r[6])[1] or r[6]]]
    assert sorted(map(tuple, with_repaired_currencies(tx).collect()), key=lambda r: r[5]) == want


def test_repaired_transfers_are_stored(spark, odd):
    report = jobs.repaired_currencies(spark, odd).collect()
    stored = spark.read.parquet(jobs.store(spark, odd, "repaired_transfers"))
    assert stored.count() == jobs.transfers(spark, odd).count()
    left = {(r.column_name, r.value): r.row_count for r in misspelt_currencies(stored).collect()}
    assert left == {(r.column_name, r.value): r.row_count for r in report if r.repaired is None}
