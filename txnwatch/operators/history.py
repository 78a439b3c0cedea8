"""Model inputs as they stood at earlier times.

A scorer that is trained on today's features learns from transfers that came after the labelled ones.
``features_as_of`` gives each account's inputs before each of its active days instead.  Transfers
are summed per account, side and day once; running totals over the days before then give every
row, so no history is read twice and a busy account has one row for each of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import filled_sides
from .modeling import INPUT_COLUMNS
from .staging import complete_staged

#: The partner column of each side, as the features name it.
_PARTNERS = {"sent": "unique_destinations", "received": "unique_sources"}


def both_sides(stg: DataFrame) -> DataFrame:
    """Two rows per complete staged transfer, one for each account, with ``side`` and ``partner``."""
    rows = complete_staged(stg)
    views = [
        F.struct(F.col(f"{own}_account_id").alias("account_id"), F.lit(side).alias("side"), F.col(f"{other}_account_id").alias("partner"))
        for side, own, other in (("sent", "src", "dst"), ("received", "dst", "src"))
    ]
    return rows.select("txn_date", "txn_timestamp", "amount", "currency", "payment_method", "is_laundering", F.inline(F.array(*views)))


def _first_seen(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Per account, side and day, how many values of each column in ``names`` the account had not had on that side before.

    All columns are looked at together, so the rows are read and moved once; ``names`` gives each count's name.
    """
    values = F.array(*[F.struct(F.lit(i).alias("which"), F.col(column).alias("value")) for i, column in enumerate(names)])
    first = rows.select("account_id", "side", "txn_date", F.inline(values)).filter("value is not null")
    first = first.groupBy("account_id", "side", "which", "value").agg(F.min("txn_date").alias("txn_date"))
    counts = [F.nullif(F.count_if(F.col("which") == i), F.lit(0)).alias(name) for i, name in enumerate(names.values())]
    return first.groupBy("account_id", "side", "txn_date").agg(*counts)


def daily_sides(stg: DataFrame) -> DataFrame:
    """One row per account, side and active day: what its transfers add to the running features."""
    rows, key = both_sides(stg), ["account_id", "side", "txn_date"]
    daily = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.max("amount").alias("largest"), F.min("amount").alias("smallest"),
        (F.var_pop("amount") * F.count(F.lit(1))).alias("spread"),
        F.min("txn_timestamp").alias("first"), F.max("txn_timestamp").alias("last"), F.max("is_laundering").alias("labelled"),
    )
    new = _first_seen(rows, {"partner": "partners", "currency": "new_currencies", "payment_method": "new_methods"})
    return daily.join(new, key, "left")


def features_as_of(stg: DataFrame) -> DataFrame:
    """Per account and day on which it is on either side of a transfer: ``as_of`` (that midnight), whether
    a transfer of that day is labelled, and the model inputs from all transfers before.

    A side without earlier transfers is filled like a missing side of ``account_features``.
    """
    # An account has few rows from here on. They are moved once, and all later steps find them together.
    daily = daily_sides(stg).repartition("account_id")
    measures = [c for c in daily.columns if c not in ("account_id", "side", "txn_date")]
    grid = daily.groupBy("account_id", "txn_date").agg(
        *[F.max(F.when(F.col("side") == side, F.struct(*measures))).alias(side) for side in _PARTNERS]
    )
    earlier = Window.partitionBy("account_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    columns = []
    for side, partner in _PARTNERS.items():
        day = {m: F.col(f"{side}.{m}") for m in measures}
        n, total = F.sum(day["n"]).over(earlier), F.sum(day["total"]).over(earlier)
        # Squares are taken around the first day's mean, which keeps them small beside the spread.
        middle = F.first(day["total"] / day["n"], ignorenulls=True).over(
            Window.partitionBy("account_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        columns += [
            n.alias(f"total_txn_{side}"), total.alias(f"total_amount_{side}"), (total / n).alias(f"avg_amount_{side}"),
            middle.alias(f"middle_{side}"), F.sum(day["spread"]).over(earlier).alias(f"spread_{side}"),
            F.max(day["largest"]).over(earlier).alias(f"max_single_txn_{side}"),
            F.min(day["smallest"]).over(earlier).alias(f"min_single_txn_{side}"),
            F.sum(day["partners"]).over(earlier).alias(f"{partner}_{side}"),
            F.sum(day["new_currencies"]).over(earlier).alias(f"unique_currencies_{side}"),
            F.sum(day["new_methods"]).over(earlier).alias(f"unique_payment_methods_{side}"),
            F.min(day["first"]).over(earlier).alias(f"first_txn_{side}_at"),
            F.max(day["last"]).over(earlier).alias(f"last_txn_{side}_at"),
            F.lit(0).alias(f"laundering_txn_count_{side}"),  # no input reads it
        ]
    label = F.greatest(*[F.coalesce(F.col(f"{side}.labelled"), F.lit(False)) for side in _PARTNERS]).cast("int")
    running = grid.select("*", label.alias("label"), *columns)
    for side in _PARTNERS:
        off = F.col(f"{side}.total") / F.col(f"{side}.n") - F.col(f"middle_{side}")
        between = F.sum(F.col(f"{side}.n") * off * off).over(earlier)
        n = F.col(f"total_txn_{side}")
        squares = F.col(f"spread_{side}") + between - n * F.pow(F.col(f"avg_amount_{side}") - F.col(f"middle_{side}"), 2)
        running = running.withColumn(f"stddev_amount_{side}", F.when(n > 1, F.sqrt(F.greatest(squares, F.lit(0.0)) / (n - 1))))
        span = F.datediff(F.to_date(f"last_txn_{side}_at"), F.to_date(f"first_txn_{side}_at"))
        running = running.withColumn(f"active_days_{side}", span)
    filled = running.select("account_id", F.col("txn_date").alias("as_of"), "label", *filled_sides())
    return filled.select("account_id", "as_of", "label", *INPUT_COLUMNS)
