"""Money that returns to its sender through two other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import account_key, from_micros, to_micros
from ..functions.sweeps import days
from ..session import stored_once


def _triangles(legs: DataFrame) -> DataFrame:
    """``a, b, c`` for every three accounts of which a pays b, b pays c and c pays a, once per ring.

    Each pair of partners is listed under its end with fewer partners, and only pairs listed under
    the same account are matched.  So a clearing account with millions of partners heads few pairs,
    and no account heads more than the square root of twice the number of pairs.
    """
    paid = stored_once(legs.select("src", "dst").distinct())
    pairs = paid.select(F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y")).distinct()
    partners = pairs.select(F.explode(F.array("x", "y")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    sized = pairs.join(partners.select(F.col("node").alias("x"), F.col("n").alias("nx")), "x").join(
        partners.select(F.col("node").alias("y"), F.col("n").alias("ny")), "y"
    )
    x_heads = (F.col("nx") < F.col("ny")) | ((F.col("nx") == F.col("ny")) & (F.col("x") < F.col("y")))
    listed = stored_once(sized.select(
        F.when(x_heads, F.col("x")).otherwise(F.col("y")).alias("head"), F.when(x_heads, F.col("y")).otherwise(F.col("x")).alias("other")
    ))
    corners = listed.withColumnRenamed("other", "p").join(listed.withColumnRenamed("other", "q"), "head").filter("p != q")
    # p pays q, so the ring is head, p, q; the other direction comes from the mirrored corner.
    rings = corners.join(paid, (F.col("p") == F.col("src")) & (F.col("q") == F.col("dst"))).select("head", "p", "q")
    for a, b in (("head", "p"), ("q", "head")):
        rings = rings.join(paid.select(F.col("src").alias(a), F.col("dst").alias(b)), [a, b], "left_semi")
    return rings.toDF("a", "b", "c")


def cycle_via_third_account(tx: DataFrame, window_days: int = 3, min_amount: float = 1000.0) -> DataFrame:
    """One row per account and two partners through which its money came back within ``window_days``.

    The three transfers run from the account to the first partner, on to the second one and back,
    each later than the one before and each of at least ``min_amount``.  ``window_start`` is the
    earliest first transfer of such a cycle, ``window_end`` its earliest return, and
    ``returned_amount`` the largest return of any cycle.  Rows with a null time, bank, account or
    amount are left out, and repeated rows change nothing.
    """
    legs = (
        tx.select(
            account_key("from_bank", "account_from").alias("src"), account_key("to_bank", "account_to").alias("dst"),
            to_micros(F.col("timestamp").cast("timestamp_ntz")).alias("t"), F.col("amount_paid").alias("amount"),
        )
        .filter((F.col("src") != F.col("dst")) & F.col("t").isNotNull() & (F.col("amount") >= min_amount))
        .groupBy("src", "dst", "t").agg(F.max("amount").alias("amount"))
    )
    # A number per ring, so that the names of its accounts don't travel with each of its transfers.
    rings = stored_once(_triangles(legs).withColumn("ring", F.monotonically_increasing_id()))
    sides = F.array(*[
        F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"), F.lit(leg).alias("leg"))
        for leg, (src, dst) in enumerate((("a", "b"), ("b", "c"), ("c", "a")))
    ])
    events = rings.select("ring", F.inline(sides)).join(legs, ["src", "dst"]).select("ring", "leg", "t", "amount")

    # The money may start on each of the three legs, so every transfer is looked at as a start and as a return.
    # All frames only grow, so a busy ring costs one sort.
    earlier = Window.partitionBy("ring").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("ring")
    width = F.lit(days(window_days))

    def of_leg(shift, function, value, window):
        """``function`` of the values on the leg that is ``shift`` legs behind the row's own."""
        return F.get(F.array(*[function(F.when(F.col("leg") == (leg + shift) % 3, value)).over(window) for leg in range(3)]), F.col("leg"))

    found = (
        events.withColumn("before", of_leg(2, F.max, F.col("t"), earlier))
        .withColumn("sent", of_leg(2, F.max, F.col("before"), earlier))
        .withColumn("returns", F.coalesce(F.col("t") - F.col("sent") <= width, F.lit(False)))
        # The first return of all ends the earliest cycle; that one starts with the first transfer near enough.
        .withColumn("last", of_leg(2, F.min, F.when(F.col("returns"), F.col("t")), whole))
    )
    cycles = found.groupBy("ring").agg(*[
        F.struct(
            F.min(F.when((F.col("leg") == leg) & (F.col("last") - F.col("t") <= width), F.col("t"))).alias("first"),
            F.min(F.when(F.col("leg") == leg, F.col("last"))).alias("last"),
            F.max(F.when((F.col("leg") == (leg + 2) % 3) & F.col("returns"), F.col("amount"))).alias("returned_amount"),
        ).alias(f"from_{leg}")
        for leg in range(3)
    ]).filter("from_0.last is not null or from_1.last is not null or from_2.last is not null")
    turns = F.array(*[
        F.struct(F.col(a).alias("account_id"), F.col(b).alias("first_partner"), F.col(c).alias("second_partner"), f"from_{leg}.*")
        for leg, (a, b, c) in enumerate((("a", "b", "c"), ("b", "c", "a"), ("c", "a", "b")))
    ])
    return cycles.join(rings, "ring").select(F.inline(turns)).filter("last is not null").select(
        "account_id", "first_partner", "second_partner",
        from_micros("first").alias("window_start"), from_micros("last").alias("window_end"), "returned_amount",
    )
