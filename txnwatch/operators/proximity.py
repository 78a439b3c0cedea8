"""Closeness of accounts to known laundering accounts in the payment network.

Risk starts at the known accounts and flows along payments, whoever paid whom: an account passes most of
what reaches it on to its neighbours in equal parts.  The scores are improved wave by wave.  Each wave goes
further in the direction of the last one (Chebyshev's method), which takes less than half the waves of
plain sums.  What a wave would still change, and how long the walks to an account are, bound the error of
every single score, so the waves stop as soon as each is known well enough, however small it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored_once
from .features import laundering_involvement
from .staging import complete_staged

#: Neighbours of one account that a single task handles.
NEIGHBOUR_BLOCK = 100_000


def _neighbours(accounts: DataFrame, stg: DataFrame) -> DataFrame:
    """``id, other`` in both directions, by the ids of ``accounts``; an account without a neighbour is its own."""
    paid = complete_staged(stg).filter("src_account_id != dst_account_id")
    pairs = paid.select(F.least("src_account_id", "dst_account_id").alias("a"), F.greatest("src_account_id", "dst_account_id").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(accounts.select(F.col("account_id").alias(end), F.col("id").alias(f"id_{end}")), end).drop(end)
    ends = F.array(*[F.struct(F.col(x).alias("id"), F.col(y).alias("other")) for x, y in (("id_a", "id_b"), ("id_b", "id_a"))])
    pairs = stored_once(pairs.select(F.inline(ends)))
    alone = accounts.join(pairs, "id", "left_anti").select("id", F.col("id").alias("other"))
    return pairs.unionAll(alone)


def risk_by_proximity(stg: DataFrame, restart: float = 0.15, tolerance: float = 0.005) -> DataFrame:
    """``account_id, is_known, neighbours, score`` for every account of staged transfers.

    The score is the share of time that a walk spends at the account, if it follows payments in either
    direction and starts again from a known account with probability ``restart`` at each step.  All
    scores add up to 1; one is 0 exactly if no chain of payments leads to a known account.  Each is wrong
    by at most the share ``tolerance``.  No known account gives zeros, and no transfers no rows.
    """
    involved = laundering_involvement(stg).select("account_id", (F.col("is_laundering_involved") == 1).alias("is_known"))
    # Numbers move faster between the waves than names.
    accounts = stored_once(involved.withColumn("id", F.monotonically_increasing_id()))
    known = accounts.filter("is_known").count()
    pairs = _neighbours(accounts, stg)
    sizes = stored_once(pairs.groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")))
    # The neighbours of a very busy account are dealt out over several blocks.
    blocks = F.ceil(F.col("neighbours") / NEIGHBOUR_BLOCK).cast("int")
    links = pairs.join(sizes, "id").select(F.col("id").alias("sender"), F.pmod(F.hash("other"), blocks).alias("block"), F.col("other").alias("id"))
    parts = int(stg.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = links.repartition(parts, "sender", "block").persist()
    # Scores are kept per neighbour: what an account passes to each of them.  ``walk`` is the score times
    # the mean number of accounts on the walks to it; it solves the same equations, started from the scores.
    start = F.when(F.col("is_known"), restart / max(known, 1) / F.col("neighbours")).otherwise(0.0)
    state = accounts.join(sizes, "id").select(
        "id", "neighbours", start.alias("start"), start.alias("score"), start.alias("walk"),
        F.lit(0.0).alias("last_score"), F.lit(0.0).alias("last_walk"),
    )
    step, reach = 2.0, 1 - restart
    state = stored_once(state)
    while known:
        passed = state.filter("score != 0 or walk != 0").select(
            F.col("id").alias("sender"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "score", "walk"
        )
        arrived = links.join(passed, ["sender", "block"]).groupBy("id").agg(F.sum("score").alias("scores"), F.sum("walk").alias("walks"))
        step = 1 / (1 - reach**2 * step / 4)
        both = state.join(arrived, "id", "left")
        score = F.col("start") + F.coalesce("scores", F.lit(0.0)) * reach / F.col("neighbours")
        walk = F.col("score") + F.coalesce("walks", F.lit(0.0)) * reach / F.col("neighbours")
        state = stored_once(both.select(
            "id", "neighbours", "start",
            (step * (score - F.col("last_score")) + F.col("last_score")).alias("score"),
            (step * (walk - F.col("last_walk")) + F.col("last_walk")).alias("walk"),
            F.col("score").alias("last_score"), F.col("walk").alias("last_walk"),
            F.abs(score - F.col("score")).alias("missing"), (walk - F.col("walk")).alias("missing_walk"),
        ))
        found = F.col("last_score") > 0
        unsure, missing, missing_walk, longest = state.agg(
            F.count_if(~found & ((F.col("last_score") != 0) | (F.col("missing") != 0))),
            *[F.max(F.when(found, F.col(c) / F.col("last_score"))) for c in ("missing", "missing_walk", "last_walk")],
        ).first()
        # All that is missing, passed on for ever, is at most this share of each score.
        if not unsure and missing_walk < 1 and missing * longest / (1 - missing_walk) <= tolerance / (1 + tolerance):
            break
    links.unpersist()
    score = F.col("last_score" if known else "score") * F.col("neighbours")
    return accounts.join(state.select("id", "neighbours", score.alias("score")), "id").drop("id")
