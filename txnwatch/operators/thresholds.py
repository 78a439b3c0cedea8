"""Choice of thresholds for the rolling fan-out rule.

A pair of thresholds flags the senders that reach both in one trailing window.  All pairs that flag
different senders are tried: for every number of destinations, senders are counted down from the
largest amount that they paid beside that many destinations.  A sender appears once for each number
of destinations up to its largest, so the work grows with the transfers and not with the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.positions import with_running_totals
from ..functions.sweeps import days, rolling_partner_window
from ..session import stored_once
from .evaluation import laundering_sources
from .rules import fan_out_rows

#: Ranges of hits that are first compared as a whole.
HIT_RANGES = 1000


def _largest_amounts(tx: DataFrame, window_days: float) -> DataFrame:
    """``account_id, destinations, amount``: the largest amount that a sender paid within a window of at least
    so many destinations, for every number up to its largest."""
    windows = rolling_partner_window(fan_out_rows(tx), "account_id", "partner", "t_us", "amount", days(window_days))
    amount = F.round(F.coalesce("window_amount", F.lit(0)), 2)
    steps = windows.groupBy("account_id", "partners").agg(F.max(amount).alias("amount"))
    down = Window.partitionBy("account_id").orderBy(F.desc("partners"))
    lower = F.coalesce(F.lead("partners").over(down), F.lit(0))
    return steps.select(
        "account_id", F.max("amount").over(down).alias("amount"), F.sequence(lower + 1, F.col("partners")).alias("counts")
    ).select("account_id", F.explode("counts").alias("destinations"), "amount")


def _not_beaten(pairs: DataFrame) -> DataFrame:
    """The rows of ``hits, flagged`` (one for each number of hits) whose precision no row of more hits reaches."""
    pairs = stored_once(pairs.withColumn("precision", F.col("hits") / F.col("flagged")))
    most = pairs.agg(F.max("hits")).first()[0] or 0
    ranged = pairs.withColumn("range", F.floor(F.col("hits") * HIT_RANGES / (most + 1)))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    bests = ranged.groupBy("range").agg(F.max("precision").alias("best")).select("range", F.max("best").over(above).alias("best_above"))
    more_hits = Window.partitionBy("range").orderBy(F.desc("hits")).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("best_within", F.max("precision").over(more_hits))
    best = F.coalesce(F.greatest("best_above", "best_within"), F.lit(0.0))
    return within.join(bests, "range").filter(F.col("precision") > best)


def rule_threshold_frontier(tx: DataFrame, window_days: float = 5) -> DataFrame:
    """The threshold pairs of the fan-out rule that no other pair beats in both precision and recall.

    One row per recall: senders flagged, hits among them (senders of a labelled transfer), precision, recall,
    and the strictest thresholds that give them, by destinations first.  Every number of destinations and
    every amount (rounded to 2 decimals) counts as a threshold.  Without a hit there is no row.
    """
    truth = stored_once(laundering_sources(tx).select("account_id", F.lit(1).alias("hit")))
    flagged = _largest_amounts(tx, window_days).join(truth, "account_id", "left")
    groups = stored_once(flagged.groupBy("destinations", "amount").agg(
        F.count(F.lit(1)).alias("flagged"), F.count("hit").alias("hits")
    ))
    order = [F.col("destinations"), F.col("amount").desc()]
    running = with_running_totals(groups, order, ["flagged", "hits"])
    # Running totals go through all numbers of destinations; take off what lies before each.
    each = groups.groupBy("destinations").agg(F.sum("flagged").alias("all_flagged"), F.sum("hits").alias("all_hits"))
    before = with_running_totals(each, [F.col("destinations")], ["all_flagged", "all_hits"]).select(
        "destinations", (F.col("all_flagged_cum") - F.col("all_flagged")).alias("earlier_flagged"),
        (F.col("all_hits_cum") - F.col("all_hits")).alias("earlier_hits"),
    )
    pairs = running.join(before, "destinations").select(
        "destinations", "amount", (F.col("flagged_cum") - F.col("earlier_flagged")).alias("flagged"),
        (F.col("hits_cum") - F.col("earlier_hits")).alias("hits"),
    ).filter("hits > 0")
    strictest = F.min(F.struct("flagged", -F.col("destinations"), -F.col("amount")))
    best = pairs.groupBy("hits").agg(strictest.alias("best")).select("hits", "best.*").toDF("hits", "flagged", "destinations", "amount")
    return _not_beaten(best).select(
        "hits", "flagged", "precision", (F.col("hits") / truth.count()).alias("recall"),
        (-F.col("destinations")).cast("long").alias("min_destinations"), (-F.col("amount")).cast("double").alias("min_total_amount"),
    )
