"""Small transfer tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from txnwatch.schema import TRANSFER_SCHEMA

T0 = dt.datetime(2022, 9, 1, 10, 0)


def transfer(src, dst, amount, when=T0, *, from_bank=70, to_bank=70, label=0, currency="US Dollar", method="ACH"):
    """One raw transfer row; ``amount`` is both paid and received."""
    return (when, from_bank, src, to_bank, dst, float(amount), currency, float(amount), currency, method, label)


def transfers(spark, rows):
    return spark.createDataFrame(rows, TRANSFER_SCHEMA)


def daily(src, counts, start=T0, dst="Z"):
    """``counts[i]`` transfers from ``src`` on day ``i`` after ``start``."""
    out = []
    for i, c in enumerate(counts):
        for j in range(c):
            out.append(transfer(src, f"{dst}{i}_{j}", 100, start + dt.timedelta(days=i, minutes=j)))
    return out
