"""Repair of misspelt currency names in raw transfers."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import ACCEPTED_CURRENCIES

CURRENCY_COLUMNS = ("payment_currency", "receiving_currency")
#: Characters that may differ between a value and the name it is repaired to.
MAX_DISTANCE = 2


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spelling(value: Column, names: Sequence[str] = ACCEPTED_CURRENCIES) -> Column:
    """``distance`` of a text to the nearest of ``names``, and ``repaired``: that name, if it is at most
    two edits away and no other is as near, else null.

    White space at both ends and the case of A-Z don't count.  An edit inserts, deletes or replaces one
    character.  The names are a short declared list, so every one of them is compared.
    """
    trimmed = _lower(F.regexp_replace(value, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
    known = F.array(*[F.struct(F.lit(name).alias("name"), _lower(F.lit(name)).alias("lower")) for name in names])
    distances = F.transform(known, lambda n: F.struct(F.levenshtein(trimmed, n["lower"]).alias("distance"), n["name"].alias("name")))
    ranked = F.array_sort(distances)
    nearest, second = ranked[0], F.get(ranked, F.lit(1))["distance"]
    clear = (nearest["distance"] <= MAX_DISTANCE) & F.coalesce(second > nearest["distance"], F.lit(True))
    return F.struct(nearest["distance"].alias("distance"), F.when(clear, nearest["name"]).alias("repaired"))


def misspelt_currencies(tx: DataFrame) -> DataFrame:
    """Every currency outside the accepted names, per column, with its number of rows, its distance to the
    nearest name and the name it is repaired to, if any.  Nulls are left out."""
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CURRENCY_COLUMNS])
    values = tx.select(F.inline(columns)).filter(~F.col("value").isin(*ACCEPTED_CURRENCIES))
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.withColumn("near", spelling(F.col("value"))).select("column_name", "value", "row_count", "near.distance", "near.repaired")


def with_repaired_currencies(tx: DataFrame) -> DataFrame:
    """``tx`` with misspelt currencies replaced where the intended name is clear; all else stays as it is.

    Only rows with a value outside the accepted names are compared with them, and no row is shuffled.
    """
    repaired = {
        c: F.when(F.col(c).isNull() | F.col(c).isin(*ACCEPTED_CURRENCIES), F.col(c)).otherwise(
            F.coalesce(spelling(F.col(c))["repaired"], F.col(c))
        )
        for c in CURRENCY_COLUMNS
    }
    return tx.withColumns(repaired)
