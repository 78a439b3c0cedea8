"""Laundering networks of a few hand-made transfers."""

from __future__ import annotations

from txnwatch.operators.networks import laundering_networks

from .rows import T0, transfer, transfers


def test_chains_join_one_network(spark):
    rows = [transfer(a, b, 10, label=1) for a, b in ("BA", "CB", "CD", "XY", "XY", "QQ")]
    rows += [transfer("A", "X", 10), transfer("E", "F", 10)]
    got = {r.account_id: (r.network_id, r.network_accounts, r.network_transfers) for r in laundering_networks(transfers(spark, rows)).collect()}
    first = {f"70:{a}": ("70:A", 4, 3) for a in "ABCD"}
    assert got == first | {f"70:{a}": ("70:X", 2, 2) for a in "XY"} | {"70:Q": ("70:Q", 1, 1)}
    assert all(r.first_at == T0 for r in laundering_networks(transfers(spark, rows)).collect())
