"""Drift of the model inputs between two periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.positions import with_running_totals
from .modeling import INPUT_COLUMNS


def _values(matrix: DataFrame, inputs: Sequence[str], in_baseline: int) -> DataFrame:
    """``feature, value`` of every non-null input, counted for its period."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in inputs]
    return matrix.select(F.inline(F.array(*pairs))).filter("value is not null").select(
        "feature", "value", F.lit(in_baseline).alias("baseline"), F.lit(1 - in_baseline).alias("current")
    )


def input_drift(baseline: DataFrame, current: DataFrame, inputs: Sequence[str] = INPUT_COLUMNS) -> DataFrame:
    """One row per input: the accounts with a value, their mean in both periods, and ``drift``.

    ``drift`` is the largest difference between the shares of accounts at or below any value: 0 for
    equal distributions, 1 for separate ones, null if a period has no values.  Rows are counted per
    distinct value before they are ordered, so an input that is mostly zero stays small.
    """
    counted = _values(baseline, inputs, 1).unionAll(_values(current, inputs, 0)).groupBy("feature", "value").agg(
        F.sum("baseline").alias("baseline"), F.sum("current").alias("current")
    )
    running = with_running_totals(counted, [F.col("feature"), F.col("value")], ["baseline", "current"])
    totals = running.groupBy("feature").agg(
        *[F.sum(p).alias(f"{p}_accounts") for p in ("baseline", "current")],
        *[F.try_divide(F.sum(F.col("value") * F.col(p)), F.sum(p)).alias(f"{p}_mean") for p in ("baseline", "current")],
        # The running totals go on from one feature to the next.
        *[(F.max(f"{p}_cum") - F.sum(p)).alias(f"{p}_before") for p in ("baseline", "current")],
    )
    share = lambda p: F.try_divide(F.col(f"{p}_cum") - F.col(f"{p}_before"), F.col(f"{p}_accounts"))
    drift = running.join(totals, "feature").groupBy("feature").agg(F.max(F.abs(share("baseline") - share("current"))).alias("drift"))
    every = baseline.sparkSession.createDataFrame([(c,) for c in inputs], "feature string")
    return every.join(totals, "feature", "left").join(drift, "feature", "left").select(
        "feature",
        *[F.coalesce(f"{p}_accounts", F.lit(0)).cast("long").alias(f"{p}_accounts") for p in ("baseline", "current")],
        "baseline_mean", "current_mean", "drift",
    )
