"""Account activity over any period, from stored daily summaries.

A summary holds what can be merged: counts, sums, largest amounts, and HyperLogLog sketches of the
partners.  A delivery adds its own summaries beside those of the history, whose transfers are not
read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .history import both_sides

#: Buckets of a sketch as a power of two: an error of 1.6 % for many partners, almost none below 100.
SKETCH_BITS = 12
_PARTNERS = {"sent": "destinations", "received": "sources"}


def daily_activity(stg: DataFrame) -> DataFrame:
    """One row per account and active day, with both sides' counts, sums, largest amounts and sketches."""
    columns = []
    for side, partners in _PARTNERS.items():
        here = F.col("side") == side
        columns += [
            F.count_if(here).alias(f"txn_{side}"), F.sum(F.when(here, F.col("amount"))).alias(f"amount_{side}"),
            F.max(F.when(here, F.col("amount"))).alias(f"max_{side}"),
            F.hll_sketch_agg(F.when(here, F.col("partner")), SKETCH_BITS).alias(partners),
        ]
    return both_sides(stg).groupBy("account_id", F.to_date("txn_date").alias("day")).agg(*columns)


def activity_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The merged activity of every account with a transfer from ``first`` to ``last``, both included; a side
    without transfers has zeros.  ``destinations`` and ``sources`` are estimates."""
    columns = []
    for side, partners in _PARTNERS.items():
        columns += [
            F.sum(f"txn_{side}").alias(f"txn_{side}"), F.coalesce(F.sum(f"amount_{side}"), F.lit(0.0)).alias(f"amount_{side}"),
            F.coalesce(F.max(f"max_{side}"), F.lit(0.0)).alias(f"max_{side}"),
            F.hll_sketch_estimate(F.hll_union_agg(partners)).alias(partners),
        ]
    return daily.filter(F.col("day").between(F.lit(first), F.lit(last))).groupBy("account_id").agg(*columns)
