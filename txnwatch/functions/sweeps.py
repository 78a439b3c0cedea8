"""Running sums and rolling windows that no busy account slows down.

Spark's sliding RANGE frames re-aggregate the whole frame each time it moves, which is
quadratic on a busy account.  The helpers here avoid that:

* ``running_sums`` splits every key into time buckets.  Bucket totals are summed per key (a
  table with one row per key and bucket), and each bucket then runs its own cumulative sum
  plus the offset of the buckets before it.
* ``rolling_partner_window`` gives a trailing-window distinct count and sum.  A partner enters the
  window when its previous time is more than ``w`` earlier and leaves ``w`` plus one microsecond
  after a time whose next one is more than ``w`` later; the running sum of those +1/-1 moves, read
  at real times, is the distinct count.  Amounts enter and leave the same sweep as exact decimals.
  Transfers are summed per partner and time, and moves per key and time, before they are
  shuffled.  Times are whole minutes, so even a clearing account has at most half a million rows
  a year left for its running sum.  Only busy keys need this; the rows of all others are shuffled
  just once, by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .expressions import MICROS_PER_DAY

#: Exact amounts; sums of them have room for four more digits.
MONEY = "decimal(34,8)"

#: Default bucket width for splitting one key's timeline: one hour, in microseconds.
DEFAULT_BUCKET_US = 3_600_000_000

#: A key with more rows than this is worked on by several tasks.
BUSY_ROWS = 1_000_000


def _widened(dtype: T.DataType) -> str | None:
    """Type that keeps the sum of two running totals inside 38 digits without losing scale."""
    if isinstance(dtype, T.DecimalType):
        return f"decimal(37,{dtype.scale})"
    return None


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    bucket_width: int = DEFAULT_BUCKET_US,
    suffix: str = "_run",
) -> DataFrame:
    """Add, for every row, the sum of each value column over all rows of the same ``keys``
    whose ``order_col`` is less than or equal to this row's (tied rows included).

    ``order_col`` must be an integral column (for example microseconds); keys must be non-null.
    The rows are shuffled once, by key and bucket; bucket totals and the final cumulative sums
    both read that one shuffle.
    """
    keys = list(keys)
    bucket = "_rs_bucket"
    d = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width))).repartition(*keys, bucket)
    totals = d.groupBy(*keys, bucket).agg(*[F.sum(v).alias(v) for v in value_cols])
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    schema = {f.name: f.dataType for f in d.schema.fields}
    offsets = totals.select(
        *keys,
        bucket,
        *[
            F.coalesce(F.sum(v).over(before), F.lit(0).cast(schema[v])).alias(f"_off_{v}")
            for v in value_cols
        ],
    )
    joined = d.join(offsets, [*keys, bucket], "inner")
    within = (
        Window.partitionBy(*keys, bucket)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out_cols = []
    for v in value_cols:
        wide = _widened(schema[v])
        run = F.sum(v).over(within)
        off = F.col(f"_off_{v}")
        if wide:
            run, off = run.cast(wide), off.cast(wide)
        out_cols.append((run + off).alias(f"{v}{suffix}"))
    return joined.select(*[c for c in df.columns], *out_cols)


def rolling_partner_window(
    rows: DataFrame, key: str, partner: str, time_us: str, amount: str, window_us: int, busy_rows: int = BUSY_ROWS
) -> DataFrame:
    """Trailing-window statistics at every distinct time of every key.

    ``rows`` holds one row per transfer with a non-null ``key``, ``partner`` and ``time_us``
    (microseconds); ``amount`` is a decimal column whose nulls are skipped.  For every distinct
    (key, t) the result has ``partners`` (distinct partners among the key's rows timed in
    ``[t - window_us, t]``), ``window_amount`` (their amount sum, null when no amount is present)
    and ``amount_rows`` (rows with an amount).
    """
    busy = F.broadcast(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > busy_rows).select(key))
    # All steps of the sweep group by the key and more, so rows that lie together by key stay where they are.
    quiet = rows.join(busy, key, "left_anti").repartition(key)
    parts = [_partner_sweep(part, key, partner, time_us, amount, window_us) for part in (quiet, rows.join(busy, key, "left_semi"))]
    return parts[0].unionByName(parts[1])


def _partner_sweep(rows: DataFrame, key: str, partner: str, time_us: str, amount: str, window_us: int) -> DataFrame:
    amt, t = F.col(amount).cast(MONEY), F.col(time_us)
    gap = F.lit(window_us)
    per_partner = rows.groupBy(key, partner, time_us).agg(
        F.coalesce(F.sum(amt), F.lit(0)).cast(MONEY).alias("_amount"), F.count(amt).alias("_rows")
    )
    near = Window.partitionBy(key, partner).orderBy(time_us)
    beside = per_partner.select("*", F.lag(t).over(near).alias("_before"), F.lead(t).over(near).alias("_after"))
    enters = F.when(F.coalesce(t - F.col("_before") <= gap, F.lit(False)), 0).otherwise(1)
    leaves = F.when(F.coalesce(F.col("_after") - t <= gap, F.lit(False)), 0).otherwise(-1)
    comes = F.struct(t.alias("_t"), enters.alias("_partners"), F.col("_amount"), F.col("_rows"), F.lit(True).alias("_real"))
    goes = F.struct(
        (t + gap + 1).alias("_t"), leaves.alias("_partners"), (-F.col("_amount")).cast(MONEY).alias("_amount"),
        (-F.col("_rows")).alias("_rows"), F.lit(False).alias("_real"),
    )
    # One row for each key and time from here on, however many transfers there are.
    moves = beside.select(key, F.inline(F.array(comes, goes))).groupBy(key, "_t").agg(
        F.sum("_partners").alias("_partners"), F.sum("_amount").cast(MONEY).alias("_amount"),
        F.sum("_rows").alias("_rows"), F.max("_real").alias("_real"),
    )
    so_far = Window.partitionBy(key).orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(c).over(so_far).alias(c) for c in ("_partners", "_amount", "_rows")]
    return moves.select(key, "_t", "_real", *totals).filter("_real").select(
        key, F.col("_t").alias(time_us), F.col("_partners").alias("partners"),
        F.when(F.col("_rows") > 0, F.col("_amount")).alias("window_amount"), F.col("_rows").alias("amount_rows"),
    )


def days(n: int | float) -> int:
    """``n`` days in microseconds."""
    return int(n * MICROS_PER_DAY)
