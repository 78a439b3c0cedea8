"""Global row positions and running totals without a single-task window.

An unpartitioned ``row_number()`` moves every row into one task.  Here rows are range partitioned
on the ordering, numbered inside each range, and shifted by the row counts of the ranges before
them.  The partitioned rows are written to the shared checkpoint folder once: counts and rows must
come from the very same ranges, and Spark would otherwise choose range limits for each anew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _in_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    start: int = 1,
    groups: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name``, a bigint: the position of each row in ``order`` within ``groups``, from
    ``start``.  ``order`` must be a total order (break ties with a key) for stable results."""
    groups = list(groups)
    ranged = _in_ranges(df, [*map(F.col, groups), *order], ranges)
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range", *groups).orderBy(*order)))
    counts = ranged.groupBy("_range", *groups).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_range").alias("_of"), *[F.col(g).alias(f"_of_{g}") for g in groups],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    same = reduce(
        Column.__and__, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups], F.col("_range") == F.col("_of")
    )
    return numbered.join(offsets, same).select(
        *df.columns, (F.col("_local") + F.col("_offset") + F.lit(start - 1)).cast("long").alias(name)
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: Sequence[str],
    suffix: str = "_cum",
    ranges: int | None = None,
) -> DataFrame:
    """Add, for each of ``values``, its running total over all rows up to and including this
    one in ``order`` (a total order), without gathering the rows into one task."""
    ranged = _in_ranges(df, order, ranges)
    local = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select("*", *[F.sum(v).over(local).alias(f"_loc_{v}") for v in values])
    totals = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    return summed.join(offsets, "_range").select(
        *df.columns, *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"{v}{suffix}") for v in values]
    )
