"""Staged transfers: bank-qualified account keys, day of transfer and renamed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import account_key, day_start


def stage_transfers(tx: DataFrame) -> DataFrame:
    """One staged row per raw row: ``src_account_id``/``dst_account_id`` keys, ``txn_date``
    at midnight, ``amount``/``currency``/``payment_method`` renamed unchanged, boolean label.
    The received amount and currency are dropped."""
    return tx.select(
        account_key("from_bank", "account_from").alias("src_account_id"),
        account_key("to_bank", "account_to").alias("dst_account_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("txn_timestamp"),
        day_start("timestamp").alias("txn_date"),
        F.col("amount_paid").cast("double").alias("amount"),
        F.col("payment_currency").alias("currency"),
        F.col("payment_format").alias("payment_method"),
        F.col("is_laundering").cast("boolean").alias("is_laundering"),
    )


def complete_staged(stg: DataFrame) -> DataFrame:
    """Staged rows usable for features and marts: both keys, the time and the amount present."""
    return stg.filter(
        F.col("src_account_id").isNotNull()
        & F.col("dst_account_id").isNotNull()
        & F.col("txn_timestamp").isNotNull()
        & F.col("amount").isNotNull()
    )
