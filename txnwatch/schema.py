"""Schemas of the raw and staged transfer tables and the checks the detectors run first."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Raw transfers, in the column order of the bank's CSV delivery.
TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("from_bank", T.IntegerType()),
        T.StructField("account_from", T.StringType()),
        T.StructField("to_bank", T.IntegerType()),
        T.StructField("account_to", T.StringType()),
        T.StructField("amount_received", T.DoubleType()),
        T.StructField("receiving_currency", T.StringType()),
        T.StructField("amount_paid", T.DoubleType()),
        T.StructField("payment_currency", T.StringType()),
        T.StructField("payment_format", T.StringType()),
        T.StructField("is_laundering", T.ByteType()),
    ]
)
TRANSFER_COLUMNS = [f.name for f in TRANSFER_SCHEMA.fields]

#: Columns every pattern detector needs.
DETECTOR_COLUMNS = ("timestamp", "from_bank", "account_from", "to_bank", "account_to", "amount_paid")

#: Currencies the staging tests accept, as the monitoring team declared them.
ACCEPTED_CURRENCIES = (
    "US Dollar", "Euro", "Yuan", "UK Pound", "Australian Dollar", "Swiss Franc", "Brazil Real",
    "Canadian Dollar", "Saudi Riyal", "Mexican Peso", "Yen", "Ruble", "Bitcoin", "Shekel", "Rupee",
)

#: Payment formats of the transfer data.
PAYMENT_FORMATS = ("ACH", "Cheque", "Credit Card", "Wire", "Cash", "Reinvestment", "Bitcoin")

RULE_NAMES = ("fan_out", "fan_in", "cycle", "velocity")


def require_columns(df: DataFrame, columns: Iterable[str] = DETECTOR_COLUMNS) -> None:
    """Fail on the driver, before any work, when ``df`` lacks one of ``columns``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"transactions missing required columns: {missing}")
