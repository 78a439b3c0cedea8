"""Networks of accounts connected by known laundering transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..functions.expressions import account_key


def laundering_networks(tx: DataFrame) -> DataFrame:
    """One row per account on either side of a labelled transfer, with its network.

    ``network_id`` is the smallest account id reachable over such transfers.  Each network has its
    number of accounts and of labelled transfers (repeated rows count each time) and the times of
    the first and last one.  Rows with a null bank or account are left out; an account that only
    paid itself is a network of one.
    """
    known = tx.filter("is_laundering = 1").select(
        account_key("from_bank", "account_from").alias("a"), account_key("to_bank", "account_to").alias("b"), "timestamp"
    ).filter("a is not null and b is not null")
    accounts = known.select("a").union(known.select("b")).distinct()
    joined = connected_components(known, "a", "b")
    members = accounts.join(joined, F.col("a") == F.col("node"), "left").select(
        F.col("a").alias("account_id"), F.coalesce("component", "a").alias("network_id")
    )
    sizes = members.groupBy("network_id").agg(F.count(F.lit(1)).alias("network_accounts"))
    activity = known.join(members, F.col("a") == F.col("account_id")).groupBy("network_id").agg(
        F.count(F.lit(1)).alias("network_transfers"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )
    return members.join(sizes, "network_id").join(activity, "network_id").select(
        "account_id", "network_id", "network_accounts", "network_transfers", "first_at", "last_at"
    )
