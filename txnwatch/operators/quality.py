"""Data-quality checks that return the offending rows and per-check failure counts.

Totals for several checks come out of one aggregation pass over the table; the offending
rows stay a lazy filter that a job can store for inspection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import ACCEPTED_CURRENCIES

STAGED_NOT_NULL = ("src_account_id", "dst_account_id", "txn_timestamp", "amount", "currency", "is_laundering")


def _stack(pairs: Sequence[tuple[str, F.Column]], names: Sequence[str]) -> F.Column:
    """Turn a one-row aggregate into rows: ``pairs`` of (label, column) become rows of ``names``."""
    return F.inline(F.array(*[F.struct(F.lit(k).alias(names[0]), v.alias(names[1])) for k, v in pairs]))


def not_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``columns``."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.filter(cond)


def check_not_null(df: DataFrame, columns: Sequence[str] = STAGED_NOT_NULL) -> DataFrame:
    """One row per column: ``null_count`` and ``failed`` (null_count > 0), in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(_stack([(c, F.col(c)) for c in columns], ["column_name", "null_count"])).select(
        "column_name", F.col("null_count").cast("long"), (F.col("null_count") > 0).alias("failed")
    )


def check_unique(df: DataFrame, column: str, table_name: str = "table") -> DataFrame:
    """Each non-null value of ``column`` occurring more than once, with its count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def accepted_values_rows(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose non-null ``column`` is not exactly one of ``values``."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_accepted_values(df: DataFrame, column: str = "currency", values: Sequence = ACCEPTED_CURRENCIES) -> DataFrame:
    """Each distinct value outside ``values`` with its row count; nulls are ignored."""
    return (
        accepted_values_rows(df, column, values)
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(column).alias("column_name"), "value", "row_count")
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str, keep: Sequence[str] = ()) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``field`` of ``parent`` exactly."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    orphans = child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )
    return orphans.select(*(keep or child.columns))


def validate_staged(stg: DataFrame) -> DataFrame:
    """The eight staging tests in one pass: not-null on six columns, accepted currencies and an
    accepted boolean label (severity ``warn``)."""
    currency_bad = F.col("currency").isNotNull() & ~F.col("currency").isin(list(ACCEPTED_CURRENCIES))
    label_bad = F.col("is_laundering").isNotNull() & ~F.col("is_laundering").isin(True, False)
    checks = [(f"not_null_{c}", c, F.col(c).isNull(), "error") for c in STAGED_NOT_NULL]
    checks.append(("accepted_values_currency", "currency", currency_bad, "error"))
    checks.append(("accepted_values_is_laundering", "is_laundering", label_bad, "warn"))
    agg = stg.agg(*[F.count_if(cond).alias(name) for name, _, cond, _ in checks])
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("check_name"),
                    F.lit(col).alias("column_name"),
                    F.col(name).cast("long").alias("failures"),
                    F.lit(sev).alias("severity"),
                )
                for name, col, _, sev in checks
            ]
        )
    )
    return agg.select(rows).withColumn("passed", F.col("failures") == 0)


def staged_check_rows(stg: DataFrame) -> dict[str, DataFrame]:
    """Offending rows of each staging test, by check name, for storing and inspection."""
    out = {f"not_null_{c}": stg.filter(F.col(c).isNull()) for c in STAGED_NOT_NULL}
    out["accepted_values_currency"] = accepted_values_rows(stg, "currency", ACCEPTED_CURRENCIES)
    out["accepted_values_is_laundering"] = accepted_values_rows(stg, "is_laundering", (True, False))
    return out
