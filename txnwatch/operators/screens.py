"""Whole-period screens: the looser, cheaper SQL versions of the four patterns.

They count over the whole input instead of a trailing window (fan-out, fan-in), pair
out-and-back transfers by time (cycles) and compare each active day with the sender's other
active days (velocity).  Distinct counts are planned as two-phase aggregations, so a hot
account contributes one partial row per task to the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import account_key, md5_prefix, round_half_away
from ..functions.sweeps import days
from .rules import (
    AMOUNT, RETURN_BUCKET_US, _baseline_stats, _exceeds, _located, between_mutual_payers, daily_baseline, returns_within,
)

SCREEN_COLUMNS = ["alert_id", "rule_name", "account_id", "severity"]
SCREEN_PREFIX = {"fan_out": "fo_", "fan_in": "fi_", "cycle": "cy_", "velocity": "vl_"}


def _paying_pairs(tx: DataFrame) -> DataFrame:
    """Each ``src, dst`` once. Both screens that count partners start from this, so Spark shuffles the pairs once for both."""
    both = (
        F.col("from_bank").isNotNull() & F.col("account_from").isNotNull()
        & F.col("to_bank").isNotNull() & F.col("account_to").isNotNull()
    )
    return tx.filter(both).select(
        account_key("from_bank", "account_from").alias("src"), account_key("to_bank", "account_to").alias("dst")
    ).distinct()


def screen_fan_out(tx: DataFrame, min_destinations: int = 8) -> DataFrame:
    """Senders that paid at least ``min_destinations`` distinct receiver keys in the period."""
    g = _paying_pairs(tx).groupBy(F.col("src").alias("account_id")).agg(F.count("dst").alias("destination_count"))
    return g.filter(F.col("destination_count") >= min_destinations).select(
        "account_id",
        F.lit("fan_out").alias("rule_name"),
        F.col("destination_count").cast("long"),
        round_half_away(F.col("destination_count") / F.lit(float(min_destinations))).alias("severity"),
    )


def screen_fan_in(tx: DataFrame, min_sources: int = 8) -> DataFrame:
    """Receivers paid by at least ``min_sources`` distinct sender keys in the period."""
    g = _paying_pairs(tx).groupBy(F.col("dst").alias("account_id")).agg(F.count("src").alias("source_count"))
    return g.filter(F.col("source_count") >= min_sources).select(
        "account_id",
        F.lit("fan_in").alias("rule_name"),
        F.col("source_count").cast("long"),
        round_half_away(F.col("source_count") / F.lit(float(min_sources))).alias("severity"),
    )


def screen_cycles(
    tx: DataFrame, window_days: float = 3, min_amount: float = 1000, bucket_us: int = RETURN_BUCKET_US
) -> DataFrame:
    """Per sender, the out-and-back pairs: each outbound transfer of at least ``min_amount``
    paired with every return, of any amount, within ``window_days`` after it.  Severity is the
    outbound amount summed once per pair, in millions."""
    rows = between_mutual_payers(_located(tx).drop("account_to"))
    legs = (
        rows.filter(F.col("amount").isNotNull() & (F.col("amount") >= F.lit(min_amount)))
        .groupBy("src", "dst", "t_us")
        .agg(F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("leg_total"))
    )
    paired = returns_within(legs, rows, days(window_days), bucket_us)
    per_sender = paired.groupBy(F.col("src").alias("account_id")).agg(
        F.sum(F.col("return_count") * F.col("legs")).alias("cycle_count"),
        F.sum(F.col("return_count").cast(AMOUNT) * F.col("leg_total")).alias("paired_amount"),
    )
    return per_sender.filter(F.col("cycle_count") > 0).select(
        "account_id",
        F.lit("cycle").alias("rule_name"),
        F.col("cycle_count").cast("long"),
        round_half_away(F.col("paired_amount").cast("double") / F.lit(1_000_000.0)).alias("severity"),
    )


def screen_velocity(tx: DataFrame, baseline_days: int = 30, z_threshold: float = 3.0) -> DataFrame:
    """Senders whose count on some active day reaches ``z_threshold`` sample deviations above
    the mean of their active days among the previous ``baseline_days``."""
    rows = _located(tx, receiver=False)
    daily = rows.groupBy(
        F.col("src").alias("account_id"), F.unix_date(F.to_date(F.timestamp_micros("t_us"))).alias("day")
    ).agg(F.count(F.lit(1)).alias("c"))
    based = daily_baseline(daily, baseline_days, zero_filled=False)
    mean, sd = _baseline_stats()
    z = F.when((F.col("n") >= 2) & (sd > 0), (F.col("c") - mean) / sd)
    flagged = (F.col("n") >= 2) & _exceeds(z_threshold, strict=False)
    per_sender = based.groupBy("account_id").agg(
        F.max("c").alias("peak_count"), F.max(z).alias("z"), F.max(flagged.cast("int")).alias("hit")
    )
    return per_sender.filter(F.col("hit") == 1).select(
        "account_id",
        F.lit("velocity").alias("rule_name"),
        F.col("peak_count").cast("long"),
        round_half_away(F.col("z")).alias("severity"),
    )


def screen_all(tx: DataFrame) -> DataFrame:
    """The four screens on ``alert_id, rule_name, account_id, severity``, ids hashed from the
    account, ranked by severity (ties by rule and account)."""
    parts = {
        "fan_out": screen_fan_out(tx),
        "fan_in": screen_fan_in(tx),
        "cycle": screen_cycles(tx),
        "velocity": screen_velocity(tx),
    }
    stacked = None
    for rule, p in parts.items():
        q = p.select(
            F.concat(F.lit(SCREEN_PREFIX[rule]), md5_prefix(F.col("account_id"))).alias("alert_id"),
            "rule_name",
            "account_id",
            "severity",
        )
        stacked = q if stacked is None else stacked.unionByName(q)
    return stacked.orderBy(F.col("severity").desc_nulls_last(), "rule_name", "account_id")
