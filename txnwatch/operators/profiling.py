"""Profiles of the transfer table: coverage, ranges, label rates, histograms and top lists.

Exact statistics that would need every value in one place (the median, the histogram of a
class's range) are rebuilt from distributed steps: range-partitioned positions for the
median, a two-row bounds table for the histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import account_key, day_start
from ..functions.quantiles import exact_percentiles

def _labelled() -> F.Column:
    return F.col("is_laundering") == 1



def column_profile(tx: DataFrame) -> DataFrame:
    """Row count, exact distinct count, range (banks only) and null count of the two bank and
    the two account-number columns.  Account numbers are counted without their bank."""
    cols = ["from_bank", "to_bank", "account_from", "account_to"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [
            F.countDistinct(c).alias(f"{c}__distinct"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
        if c.endswith("bank"):
            aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    one = tx.agg(*aggs)
    structs = []
    for c in cols:
        bank = c.endswith("bank")
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").cast("long").alias("row_count"),
                F.col(f"{c}__distinct").cast("long").alias("distinct_count"),
                (F.col(f"{c}__min") if bank else F.lit(None)).cast("long").alias("min_value"),
                (F.col(f"{c}__max") if bank else F.lit(None)).cast("long").alias("max_value"),
                F.col(f"{c}__nulls").cast("long").alias("null_count"),
            )
        )
    return one.select(F.inline(F.array(*structs)))


def time_coverage(tx: DataFrame) -> DataFrame:
    """First and last timestamp, distinct calendar days and rows without a timestamp."""
    return tx.agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.countDistinct(F.to_date("timestamp")).cast("long").alias("distinct_days"),
        F.count_if(F.col("timestamp").isNull()).cast("long").alias("null_timestamps"),
    )


def amount_summary(tx: DataFrame, columns: Sequence[str] = ("amount_paid", "amount_received")) -> DataFrame:
    """Minimum, maximum and exact interpolated median of each amount column.

    The median is read off range-partitioned positions (no single task holds the values):
    the middle value, or the mean of the two middle ones for an even count.
    """
    long = None
    for c in columns:
        part = tx.select(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        long = part if long is None else long.unionByName(part)
    stats = long.groupBy("column_name").agg(F.min("v").alias("min_amount"), F.max("v").alias("max_amount"))
    median = exact_percentiles(long, "v", [0.5], groups=["column_name"]).select(
        "column_name", F.col("value").alias("median_amount")
    )
    return stats.join(median, "column_name", "left").select("column_name", "min_amount", "max_amount", "median_amount")


def label_rate_by(tx: DataFrame, column: str = "receiving_currency", order_by: str = "count") -> DataFrame:
    """Transfers, labelled transfers and labelled percentage per value of ``column`` (nulls are a
    group of their own), by count descending or, with ``order_by='rate'``, by rate descending."""
    if column not in ("receiving_currency", "payment_currency", "payment_format"):
        raise ValueError(f"label_rate_by supports currencies and payment format, not {column!r}")
    g = tx.groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_if(_labelled()).alias("laundering_count")
    )
    g = g.select(
        "value", "txn_count", F.col("laundering_count").cast("long"),
        (F.col("laundering_count") * F.lit(100.0) / F.col("txn_count")).alias("laundering_rate_pct"),
    )
    if order_by == "rate":
        return g.orderBy(F.col("laundering_rate_pct").desc(), F.col("txn_count").desc(), F.col("value").asc_nulls_last())
    return g.orderBy(F.col("txn_count").desc(), F.col("value").asc_nulls_last())


def class_balance(df: DataFrame, label: str = "is_laundering") -> DataFrame:
    """Count and percentage share of each label value."""
    from pyspark.sql import Window

    g = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    return g.select(
        label, "count", (F.col("count") * F.lit(100.0) / F.sum("count").over(Window.partitionBy())).alias("pct")
    ).orderBy(label)


def daily_counts(tx: DataFrame) -> DataFrame:
    """Transfers per calendar day and label value; rows without a time form the null day."""
    return (
        tx.groupBy(day_start("timestamp").alias("day"), F.col("is_laundering"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .orderBy(F.col("day").asc_nulls_last(), F.col("is_laundering").asc_nulls_last())
    )


def amount_histogram(
    tx: DataFrame, bins: int = 50, between: tuple[float, float] | None = None
) -> DataFrame:
    """Per-class histogram of positive paid amounts.

    Without ``between`` each class's bins split its own [minimum, maximum]; with it, that
    interval (values outside are dropped).  The maximum falls in the last bin.  ``density``
    is count / (class rows in range x bin width); every row is counted.
    """
    rows = tx.filter(F.col("amount_paid") > 0).select("is_laundering", F.col("amount_paid").alias("x"))
    if between is not None:
        lo_v, hi_v = float(between[0]), float(between[1])
        rows = rows.filter((F.col("x") >= lo_v) & (F.col("x") <= hi_v))
        bounds = rows.groupBy("is_laundering").agg(F.count(F.lit(1)).alias("n")).select(
            "is_laundering", "n", F.lit(lo_v).alias("lo"), F.lit(hi_v).alias("hi")
        )
    else:
        bounds = rows.groupBy("is_laundering").agg(
            F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")
        )
        # A class with a single distinct value gets a unit-wide range around it.
        same = F.col("lo") == F.col("hi")
        bounds = bounds.select(
            "is_laundering", "n",
            F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per class: the bounds table is as small as the label's value set.
    b = F.broadcast(bounds)
    binned = rows.join(b, "is_laundering").select(
        "is_laundering",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")), F.lit(bins - 1)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("is_laundering", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(
        "is_laundering", "n", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return (
        grid.join(counts, ["is_laundering", "bin"], "left")
        .select(
            "is_laundering",
            "bin",
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * F.col("width"))).alias("density"),
        )
        .orderBy("is_laundering", "bin")
    )


def threshold_bands(tx: DataFrame) -> DataFrame:
    """Labelled rate of transfers just below (9,000-9,999) and just above (10,000-10,500) the
    10,000 reporting threshold; amounts between the bands are ``other``."""
    x = F.col("amount_paid")
    band = (
        F.when(x.between(9000, 9999), F.lit("$9000-$9999"))
        .when(x.between(10000, 10500), F.lit("$10000-$10500"))
        .otherwise(F.lit("other"))
    )
    return (
        tx.filter(x.between(9000, 10500))
        .groupBy(band.alias("amount_band"))
        .agg(F.count(F.lit(1)).alias("count"), F.count_if(_labelled()).cast("long").alias("laundering_count"))
        .withColumn("laundering_rate_pct", F.col("laundering_count") * F.lit(100.0) / F.col("count"))
        .orderBy("amount_band")
    )


def currency_corridors(tx: DataFrame, min_count: int = 10000, k: int = 20) -> DataFrame:
    """Currency pairs with more than ``min_count`` transfers, the ``k`` with the highest
    labelled rate (ties by volume, then the currencies)."""
    g = tx.groupBy("receiving_currency", "payment_currency").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_labelled()).cast("long").alias("laundering")
    )
    return (
        g.filter(F.col("total") > min_count)
        .withColumn("laundering_rate_pct", F.col("laundering") * F.lit(100.0) / F.col("total"))
        .orderBy(
            F.col("laundering_rate_pct").desc(), F.col("total").desc(),
            F.col("receiving_currency").asc_nulls_last(), F.col("payment_currency").asc_nulls_last(),
        )
        .limit(k)
    )


def top_senders(tx: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest senders (bank and account number) with distinct receiving numbers,
    paid volume and labelled count."""
    g = tx.groupBy("from_bank", "account_from").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.countDistinct("account_to").alias("unique_counterparties"),
        F.sum("amount_paid").alias("total_volume"),
        F.count_if(_labelled()).cast("long").alias("laundering_count"),
    )
    return g.orderBy(
        F.col("txn_count").desc(), F.col("from_bank").asc_nulls_last(), F.col("account_from").asc_nulls_last()
    ).limit(k)


APPROX_COLUMNS = ("from_bank", "to_bank", "account_from", "account_to", "sender_key", "receiver_key")


def approx_column_profile(tx: DataFrame, log_entries: int = 15) -> DataFrame:
    """Row count, null count and estimated distinct values of the banks, account numbers and full
    account keys, in one pass.

    Theta sketches of ``2 ** log_entries`` entries are exact up to that many distinct values; beyond,
    the standard error is one in the square root of the entries (0.6 % by default).
    """
    keyed = tx.select(
        "from_bank", "to_bank", "account_from", "account_to",
        account_key("from_bank", "account_from").alias("sender_key"),
        account_key("to_bank", "account_to").alias("receiver_key"),
    )
    found = keyed.agg(*[
        F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c).cast("string"), log_entries)).alias("approx_distinct"),
        ).alias(c)
        for c in APPROX_COLUMNS
    ])
    return found.select(F.inline(F.array(*APPROX_COLUMNS)))


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_amount_quantiles(
    tx: DataFrame, probabilities: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Paid-amount percentiles per payment format (null its own group) from a mergeable
    quantile sketch: each answer is an observed amount whose rank is within
    ``txn_count / accuracy`` of the requested one."""
    g = tx.filter(F.col("amount_paid").isNotNull()).groupBy("payment_format").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.percentile_approx("amount_paid", list(probabilities), accuracy).alias("qs"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return g.select(
        "payment_format", "txn_count", F.inline(F.arrays_zip(ps.alias("p"), F.col("qs").alias("amount")))
    ).select("payment_format", "p", "txn_count", "amount")
