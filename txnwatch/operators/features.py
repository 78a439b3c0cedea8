"""Per-account features: sending and receiving aggregates, derived ratios and the target.

``account_features`` is one full outer join of the two side aggregates.  Both sides come out
of their aggregation hash-partitioned on the account, so the join adds no shuffle, and the
account universe and the involvement flag fall out of the join instead of extra passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import safe_ratio
from .staging import complete_staged

SIDE_AGGREGATES = [
    "total_txn", "total_amount", "avg_amount", "stddev_amount", "max_single_txn", "min_single_txn",
    "unique_partners", "unique_currencies", "unique_payment_methods", "first_txn", "last_txn",
    "active_days", "laundering_txn_count", "laundering_rate",
]

FEATURE_COLUMNS = [
    "account_id",
    "total_txn_sent", "total_amount_sent", "avg_amount_sent", "stddev_amount_sent",
    "max_single_txn_sent", "min_single_txn_sent", "unique_destinations_sent",
    "first_txn_sent_at", "last_txn_sent_at", "active_days_sent", "unique_currencies_sent",
    "unique_payment_methods_sent", "laundering_txn_count_sent", "avg_daily_txn_sent",
    "destination_diversity_ratio_sent", "laundering_ratio_sent",
    "total_txn_received", "total_amount_received", "avg_amount_received", "stddev_amount_received",
    "max_single_txn_received", "min_single_txn_received", "unique_sources_received",
    "first_txn_received_at", "last_txn_received_at", "active_days_received",
    "unique_currencies_received", "unique_payment_methods_received", "laundering_txn_count_received",
    "avg_daily_txn_received", "source_diversity_ratio_received", "laundering_ratio_received",
    "send_receive_ratio", "is_laundering_involved",
]


def _side(stg: DataFrame, account: str, partner: str, suffix: str, partner_name: str) -> DataFrame:
    rows = complete_staged(stg)
    label = F.col("is_laundering")
    g = rows.groupBy(F.col(account).alias("account_id")).agg(
        F.count(F.lit(1)).alias(f"total_txn_{suffix}"),
        F.sum("amount").alias(f"total_amount_{suffix}"),
        F.avg("amount").alias(f"avg_amount_{suffix}"),
        F.stddev_samp("amount").alias(f"stddev_amount_{suffix}"),
        F.max("amount").alias(f"max_single_txn_{suffix}"),
        F.min("amount").alias(f"min_single_txn_{suffix}"),
        F.countDistinct(partner).alias(f"{partner_name}_{suffix}"),
        # Few values each: as sets they take no copy of every row, which a second distinct count would.
        F.size(F.collect_set("currency")).alias(f"unique_currencies_{suffix}"),
        F.size(F.collect_set("payment_method")).alias(f"unique_payment_methods_{suffix}"),
        F.min("txn_timestamp").alias(f"first_txn_{suffix}_at"),
        F.max("txn_timestamp").alias(f"last_txn_{suffix}_at"),
        F.count_if(label).alias(f"laundering_txn_count_{suffix}"),
    )
    return g.select(
        "account_id",
        F.col(f"total_txn_{suffix}").cast("long"),
        f"total_amount_{suffix}", f"avg_amount_{suffix}", f"stddev_amount_{suffix}",
        f"max_single_txn_{suffix}", f"min_single_txn_{suffix}",
        F.col(f"{partner_name}_{suffix}").cast("long"),
        F.col(f"unique_currencies_{suffix}").cast("long"),
        F.col(f"unique_payment_methods_{suffix}").cast("long"),
        f"first_txn_{suffix}_at", f"last_txn_{suffix}_at",
        F.datediff(F.to_date(f"last_txn_{suffix}_at"), F.to_date(f"first_txn_{suffix}_at"))
        .cast("int").alias(f"active_days_{suffix}"),
        F.col(f"laundering_txn_count_{suffix}").cast("long"),
        (F.col(f"laundering_txn_count_{suffix}") / F.col(f"total_txn_{suffix}")).alias(f"laundering_rate_{suffix}"),
    )


def sender_features(stg: DataFrame) -> DataFrame:
    """Fourteen sending-side aggregates per ``src_account_id``."""
    return _side(stg, "src_account_id", "dst_account_id", "sent", "unique_destinations")


def receiver_features(stg: DataFrame) -> DataFrame:
    """The same fourteen aggregates per ``dst_account_id``, over the paid amount and currency."""
    return _side(stg, "dst_account_id", "src_account_id", "received", "unique_sources")


def account_universe(stg: DataFrame) -> DataFrame:
    """Every account key that sent or received a complete staged transfer."""
    rows = complete_staged(stg)
    return (
        rows.select(F.col("src_account_id").alias("account_id"))
        .union(rows.select(F.col("dst_account_id").alias("account_id")))
        .distinct()
    )


def laundering_involvement(stg: DataFrame) -> DataFrame:
    """1 for accounts on either side of a labelled transfer, else 0, for every account."""
    rows = complete_staged(stg)
    flag = F.col("is_laundering").cast("int")
    both = rows.select(F.col("src_account_id").alias("account_id"), flag.alias("f")).union(
        rows.select(F.col("dst_account_id").alias("account_id"), flag.alias("f"))
    )
    return both.groupBy("account_id").agg(F.coalesce(F.max("f"), F.lit(0)).cast("int").alias("is_laundering_involved"))


def account_features(stg: DataFrame) -> DataFrame:
    """The 35-column feature table: both sides zero-filled, ratios and the involvement target."""
    sent = sender_features(stg).drop("laundering_rate_sent")
    recv = receiver_features(stg).drop("laundering_rate_received")
    return sent.join(recv, "account_id", "full_outer").select("account_id", *filled_sides())


def filled_sides() -> list[F.Column]:
    """The feature columns behind ``account_id``, from the aggregates of both sides in one row; a missing
    side counts as zeros."""

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    out = {}
    for side, partner in (("sent", "unique_destinations_sent"), ("received", "unique_sources_received")):
        out[f"total_txn_{side}"] = z(f"total_txn_{side}").cast("long")
        for a in ("total_amount", "avg_amount", "stddev_amount", "max_single_txn", "min_single_txn"):
            out[f"{a}_{side}"] = z(f"{a}_{side}").cast("double")
        out[partner] = z(partner).cast("long")
        out[f"first_txn_{side}_at"] = F.col(f"first_txn_{side}_at")
        out[f"last_txn_{side}_at"] = F.col(f"last_txn_{side}_at")
        out[f"active_days_{side}"] = z(f"active_days_{side}").cast("int")
        out[f"unique_currencies_{side}"] = z(f"unique_currencies_{side}").cast("long")
        out[f"unique_payment_methods_{side}"] = z(f"unique_payment_methods_{side}").cast("long")
        out[f"laundering_txn_count_{side}"] = z(f"laundering_txn_count_{side}").cast("long")
        total = z(f"total_txn_{side}")
        out[f"avg_daily_txn_{side}"] = safe_ratio(total, z(f"active_days_{side}"))
        ratio_name = "destination_diversity_ratio_sent" if side == "sent" else "source_diversity_ratio_received"
        out[ratio_name] = safe_ratio(z(partner), total)
        out[f"laundering_ratio_{side}"] = safe_ratio(z(f"laundering_txn_count_{side}"), total)
    out["send_receive_ratio"] = safe_ratio(z("total_amount_sent"), z("total_amount_received"))
    out["is_laundering_involved"] = (
        ((z("laundering_txn_count_sent") > 0) | (z("laundering_txn_count_received") > 0)).cast("int")
    )
    return [out[c].alias(c) for c in FEATURE_COLUMNS[1:]]
