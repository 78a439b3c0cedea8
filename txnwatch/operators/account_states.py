"""What was known about each account on every past day.

A mart built at the end of some day flags an account by its transfers up to then.  Nothing is rebuilt for
each day here: partners and transfers are counted by the day on which they first appear, and running
counts over days tell when a rule starts or stops to flag the account.  An account has at most one row a
day from then on, however many transfers it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import day_start
from ..schema import RULE_NAMES
from ..session import stored_once
from .evaluation import laundering_sources
from .staging import complete_staged, stage_transfers

FLAGS = ("is_sender", "is_receiver", "is_laundering_account")


def _by_day(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("day")


def _edges(stg: DataFrame) -> DataFrame:
    """Each payer and payee with the days of their first and their first labelled transfer, and a count per day."""
    return stored_once(
        complete_staged(stg).groupBy("src_account_id", "dst_account_id", F.col("txn_date").alias("day")).agg(
            F.count(F.lit(1)).alias("sent"), F.coalesce(F.max("is_laundering"), F.lit(False)).alias("labelled")
        )
    )


def _from(rows: DataFrame, name: str, on: Column | None = None) -> DataFrame:
    return rows.select("account_id", "day", F.lit(name).alias("name"), (F.lit(True) if on is None else on).alias("is_on"))


def _reached(first_seen: DataFrame, least: int, rule: str) -> DataFrame:
    """The day on which an account has ``least`` rows of ``first_seen`` (``account_id, day``)."""
    daily = first_seen.groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("new"))
    reached = daily.withColumn("so_far", F.sum("new").over(_by_day("account_id"))).filter(F.col("so_far") >= least)
    return _from(reached.groupBy("account_id").agg(F.min("day").alias("day")), rule)


def _alert_changes(edges: DataFrame, partners: int = 8, returned: int = 2, per_day: float = 20) -> DataFrame:
    """``account_id, day, name, is_on``: from which day a mart rule flags an account, or no longer does."""
    pairs = edges.groupBy("src_account_id", "dst_account_id").agg(F.min("day").alias("day"))
    ends = [F.least("src_account_id", "dst_account_id").alias("a"), F.greatest("src_account_id", "dst_account_id").alias("b")]
    both = pairs.groupBy(*ends).agg(F.count(F.lit(1)).alias("ways"), F.max("day").alias("day")).filter("ways = 2 or a = b")
    sent = edges.groupBy(F.col("src_account_id").alias("account_id"), "day").agg(F.sum("sent").alias("sent"))
    days = F.datediff("day", F.min("day").over(_by_day("account_id")))
    busy = sent.withColumn("is_busy", (days > 0) & (F.sum("sent").over(_by_day("account_id")) >= days * per_day))
    turned = busy.withColumn("before", F.lag("is_busy", 1, False).over(_by_day("account_id"))).filter("is_busy != before")
    return reduce(DataFrame.unionAll, [
        _reached(pairs.select(F.col("src_account_id").alias("account_id"), "day"), partners, "fan_out"),
        _reached(pairs.select(F.col("dst_account_id").alias("account_id"), "day"), partners, "fan_in"),
        _reached(both.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("account_id"), "day"), returned, "cycle"),
        _from(turned, "velocity", F.col("is_busy")),
    ])


def account_history(stg: DataFrame) -> DataFrame:
    """One row per account and period in which nothing known about it changed.

    ``valid_from`` is the day from which the state holds, and ``valid_to`` the day on which the next begins,
    null for the latest.  The state is whether the account had sent, received, or taken part in a
    labelled transfer by the end of the day, and the ``rules`` of the alert mart that flagged it, sorted and
    joined by commas, else null.  Transfers that lack a bank, account, time or amount are left out.
    """
    edges = _edges(stg)
    sides = F.inline(F.array(
        F.struct(F.col("src_account_id").alias("account_id"), F.lit("is_sender").alias("name")),
        F.struct(F.col("dst_account_id").alias("account_id"), F.lit("is_receiver").alias("name")),
    ))
    seen = edges.select("day", "labelled", sides)
    roles = seen.select("account_id", "day", F.explode(F.array("name", F.when(F.col("labelled"), "is_laundering_account"))).alias("name"))
    first = roles.filter("name is not null").groupBy("account_id", "name").agg(F.min("day").alias("day"))
    changes = first.select("account_id", "day", "name", F.lit(True).alias("is_on")).unionAll(_alert_changes(edges))
    names = [*FLAGS, *sorted(RULE_NAMES)]
    daily = changes.groupBy("account_id", "day").agg(*[F.max(F.when(F.col("name") == n, F.col("is_on"))).alias(n) for n in names])
    state = daily.select(
        "account_id", "day", *[F.coalesce(F.last(n, True).over(_by_day("account_id")), F.lit(False)).alias(n) for n in names]
    )
    rules = F.concat_ws(",", *[F.when(F.col(n), n) for n in names[len(FLAGS):]])
    return state.select(
        "account_id", F.col("day").alias("valid_from"), F.lead("day").over(_by_day("account_id")).alias("valid_to"),
        *FLAGS, F.when(rules != "", rules).alias("rules"),
    )


def known_on(history: DataFrame, day: Column) -> DataFrame:
    """The rows of a history that held at the end of ``day``."""
    return history.filter((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def monitor_precision_drift(tx: DataFrame) -> DataFrame:
    """New alerts of each mart rule per day, and how many of them hit a sender of labelled transfers.

    An alert is new on the first day that the rule flags its account, and only then.  ``precision`` is the
    share of hits, ``precision_to_date`` the same over all days so far; both are 0 without alerts.  Every
    day from the first to the last transfer has a row for each rule.
    """
    first = _alert_changes(_edges(stage_transfers(tx))).filter("is_on").groupBy("account_id", F.col("name").alias("rule_name")).agg(
        F.min("day").alias("day")
    )
    truth = laundering_sources(tx).select("account_id", F.lit(1).alias("hit"))
    daily = first.join(truth, "account_id", "left").groupBy("day", "rule_name").agg(
        F.count(F.lit(1)).alias("new_alerts"), F.count("hit").alias("hits")
    )
    span = tx.agg(F.min(day_start("timestamp")).alias("first"), F.max(day_start("timestamp")).alias("last")).filter("first is not null")
    days = span.select(F.explode(F.expr("sequence(first, last, interval 1 day)")).alias("day"))
    grid = days.select("day", F.explode(F.array(*map(F.lit, RULE_NAMES))).alias("rule_name"))
    counts = grid.join(daily, ["day", "rule_name"], "left").fillna(0, ["new_alerts", "hits"])
    share = F.coalesce(F.try_divide("hits", "new_alerts"), F.lit(0.0))
    to_date = F.try_divide(F.sum("hits").over(_by_day("rule_name")), F.sum("new_alerts").over(_by_day("rule_name")))
    return counts.select(
        "day", "rule_name", "new_alerts", "hits", share.alias("precision"), F.coalesce(to_date, F.lit(0.0)).alias("precision_to_date")
    )
