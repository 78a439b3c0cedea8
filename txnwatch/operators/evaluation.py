"""Evaluation of alerts and scores against labels.

Rule metrics work on distinct accounts; score metrics work on a table of ``account_id,
y_true, y_proba``.  Curves (average precision, ROC area) aggregate by distinct score first
and then take running totals over range-partitioned scores, so no step gathers the accounts
into one task; top-k cut-offs are positions from the same machinery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import account_key
from ..functions.positions import with_running_totals
from ..schema import RULE_NAMES

RULE_KS = (50, 100, 500, 1000)
SCORE_KS = (50, 100, 500, 1000, 5000)


def laundering_sources(tx: DataFrame) -> DataFrame:
    """Senders with at least one labelled transfer: labelled and total sent counts."""
    rows = tx.filter(F.col("from_bank").isNotNull() & F.col("account_from").isNotNull())
    g = rows.groupBy(account_key("from_bank", "account_from").alias("account_id")).agg(
        F.count_if(F.col("is_laundering") == 1).cast("long").alias("laundering_count"),
        F.count(F.lit(1)).alias("total_count"),
    )
    return g.filter(F.col("laundering_count") > 0)


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def alert_precision_recall(alerts: DataFrame, truth: DataFrame) -> DataFrame:
    """Hits, false alarms, misses, precision and recall over distinct accounts."""
    a = alerts.select("account_id").filter(F.col("account_id").isNotNull()).distinct().withColumn("a", F.lit(1))
    t = truth.select("account_id").filter(F.col("account_id").isNotNull()).distinct().withColumn("t", F.lit(1))
    j = a.join(t, "account_id", "full_outer")
    m = j.agg(
        F.count_if(F.col("a") == 1).alias("alerted"),
        F.count_if(F.col("t") == 1).alias("truth_accounts"),
        F.count_if((F.col("a") == 1) & (F.col("t") == 1)).alias("hits"),
    )
    return m.select(
        F.col("alerted").cast("long"),
        F.col("truth_accounts").cast("long"),
        F.col("hits").cast("long"),
        (F.col("alerted") - F.col("hits")).cast("long").alias("false_alarms"),
        (F.col("truth_accounts") - F.col("hits")).cast("long").alias("misses"),
        _ratio(F.col("hits"), F.col("alerted")).alias("precision"),
        _ratio(F.col("hits"), F.col("truth_accounts")).alias("recall"),
    )


def _numbered_top(df: DataFrame, order: Sequence[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their position ``pos``; only these are numbered."""
    return df.orderBy(*order).limit(k).withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def _first_positions(alerts: DataFrame, truth: DataFrame, k: int) -> DataFrame:
    """Each account's first position among the ``k`` severest alerts, flagged if in ``truth``."""
    order = [F.col("severity").desc_nulls_last(), F.col("account_id").asc()]
    order += [F.col("alert_id").asc()] if "alert_id" in alerts.columns else []
    ranked = _numbered_top(alerts, order, k)
    first = ranked.groupBy("account_id").agg(F.min("pos").alias("pos"))
    t = truth.select("account_id").distinct().withColumn("hit", F.lit(True))
    return first.join(t, "account_id", "left").withColumn("hit", F.coalesce("hit", F.lit(False)))


def alert_precision_at_k(alerts: DataFrame, truth: DataFrame, ks: Sequence[int] = RULE_KS) -> DataFrame:
    """For the first k alert rows by severity (ties by account): distinct accounts among them,
    those in ``truth`` and their ratio."""
    first = _first_positions(alerts, truth, max(ks))
    aggs = []
    for k in ks:
        aggs += [
            F.count_if(F.col("pos") <= k).alias(f"a{k}"),
            F.count_if((F.col("pos") <= k) & F.col("hit")).alias(f"h{k}"),
        ]
    one = first.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"),
                    F.col(f"a{k}").cast("long").alias("accounts"),
                    F.col(f"h{k}").cast("long").alias("hits"),
                    _ratio(F.col(f"h{k}"), F.col(f"a{k}")).alias("precision"),
                )
                for k in ks
            ]
        )
    )
    return one.select(rows)


def alerts_by_rule(alerts: DataFrame, rules: Sequence[str] = RULE_NAMES) -> DataFrame:
    """Alert rows per rule, 0 for a rule without alerts."""
    spark = alerts.sparkSession
    names = spark.createDataFrame([(r,) for r in rules], "rule_name string")
    counts = alerts.groupBy("rule_name").agg(F.count(F.lit(1)).alias("alert_count"))
    return names.join(counts, "rule_name", "left").select(
        "rule_name", F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count")
    )


def rule_evaluation(alerts: DataFrame, truth: DataFrame, rules: Sequence[str] = RULE_NAMES) -> DataFrame:
    """Per rule and for ``all`` (their union): distinct alerted accounts, hits, false alarms,
    misses, precision and recall against ``truth``.

    Truth accounts are repeated once per reported rule (a fixed factor) and stacked with the
    alerts, and the few rule names are joined in so that none is missing.
    """
    names = [*rules, "all"]
    alerted = alerts.select("rule_name", "account_id", F.lit(1).alias("a"), F.lit(0).alias("t")).union(
        alerts.select(F.lit("all").alias("rule_name"), "account_id", F.lit(1).alias("a"), F.lit(0).alias("t"))
    )
    truths = truth.select(
        F.explode(F.array(*[F.lit(r) for r in names])).alias("rule_name"), "account_id",
        F.lit(0).alias("a"), F.lit(1).alias("t"),
    )
    per_account = alerted.union(truths).filter(F.col("rule_name").isin(names)).groupBy("rule_name", "account_id").agg(
        F.max("a").alias("a"), F.max("t").alias("t")
    )
    reported = alerts.sparkSession.createDataFrame([(name,) for name in names], "rule_name string")
    per_rule = reported.join(per_account, "rule_name", "left").groupBy("rule_name").agg(
        F.count_if(F.col("a") == 1).alias("alerted_accounts"),
        F.count_if((F.col("a") == 1) & (F.col("t") == 1)).alias("hits"),
        F.count_if(F.col("t") == 1).alias("truth_n"),
    )
    a, h, n = F.col("alerted_accounts"), F.col("hits"), F.col("truth_n")
    return per_rule.select(
        "rule_name",
        a.cast("long").alias("alerted_accounts"),
        h.cast("long").alias("hits"),
        (a - h).cast("long").alias("false_alarms"),
        (n - h).cast("long").alias("misses"),
        _ratio(h, a).alias("precision"),
        _ratio(h, n).alias("recall"),
    )


def confusion_matrix(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """True and false negatives and positives with positive meaning ``y_proba >= threshold``."""
    pred = F.col("y_proba") >= threshold
    y = F.col("y_true") == 1
    return scores.agg(
        F.count_if(~pred & ~y).cast("long").alias("tn"),
        F.count_if(pred & ~y).cast("long").alias("fp"),
        F.count_if(~pred & y).cast("long").alias("fn"),
        F.count_if(pred & y).cast("long").alias("tp"),
    )


def classification_report(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted averages."""
    cm = confusion_matrix(scores, threshold)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))

    def f1(p, r):
        return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))

    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    acc = _ratio(tn + tp, total)
    w0, w1 = _ratio(s0, total), _ratio(s1, total)
    rows = [
        ("0", p0, r0, f1(p0, r0), s0),
        ("1", p1, r1, f1(p1, r1), s1),
        ("accuracy", acc, acc, acc, total),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, total),
        ("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1(p0, r0) * w0 + f1(p1, r1) * w1, total),
    ]
    return cm.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("label"),
                        p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"),
                        s.cast("long").alias("support"),
                    )
                    for name, p, r, f, s in rows
                ]
            )
        )
    )


def _score_levels(scores: DataFrame) -> DataFrame:
    """Positives and negatives per distinct score."""
    return scores.groupBy(F.col("y_proba").alias("s")).agg(
        F.count_if(F.col("y_true") == 1).cast("long").alias("pos"),
        F.count_if(F.col("y_true") != 1).cast("long").alias("neg"),
    )


def average_precision(scores: DataFrame) -> DataFrame:
    """Average precision: the sum over distinct thresholds, descending, of the recall step
    times the precision at that threshold (tied scores enter together)."""
    levels = with_running_totals(_score_levels(scores), [F.col("s").desc()], ["pos", "neg"])
    agg = levels.agg(
        F.sum(F.col("pos") * F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).alias("c"),
        F.sum("pos").alias("positives"),
        F.sum(F.col("pos") + F.col("neg")).alias("accounts"),
    )
    return agg.select(
        F.when(F.col("positives") > 0, F.col("c") / F.col("positives")).alias("average_precision"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting half."""
    levels = with_running_totals(_score_levels(scores), [F.col("s").asc()], ["neg"])
    agg = levels.agg(
        F.sum(F.col("pos") * (F.col("neg_cum") - F.col("neg") + F.col("neg") * F.lit(0.5))).alias("u"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    return agg.select(
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("u") / (F.col("p") * F.col("n"))).alias("roc_auc")
    )


def score_precision_at_k(scores: DataFrame, ks: Sequence[int] = SCORE_KS) -> DataFrame:
    """Positives among the k highest scores (ties by account): precision = hits / k, recall =
    hits / all positives."""
    top = _numbered_top(scores, [F.col("y_proba").desc(), F.col("account_id").asc()], max(ks))
    y = F.col("y_true") == 1
    hits = top.agg(*[F.count_if(y & (F.col("pos") <= k)).alias(f"h{k}") for k in ks])
    one = hits.crossJoin(scores.agg(F.count_if(y).alias("p")))  # one row each
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("k"),
                        F.col(f"h{k}").cast("long").alias("hits"),
                        (F.col(f"h{k}") / F.lit(float(k))).alias("precision"),
                        _ratio(F.col(f"h{k}"), F.col("p")).alias("recall"),
                    )
                    for k in ks
                ]
            )
        )
    )


def calibrated_precision_at_k(scores: DataFrame, ks: Sequence[int] = SCORE_KS) -> DataFrame:
    """Hits, precision and recall among the first k accounts by ``raw_proba`` and by
    ``calibrated_proba`` (ties by account), and how many accounts both queues share."""
    queues = {}
    for name in ("raw", "calibrated"):
        top = _numbered_top(scores, [F.col(f"{name}_proba").desc(), F.col("account_id").asc()], max(ks))
        queues[name] = top.select("account_id", "y_true", F.col("pos").alias(name))
    both = queues["raw"].join(queues["calibrated"], ["account_id", "y_true"], "full")
    per_k = both.withColumn("k", F.explode(F.array(*map(F.lit, ks)))).groupBy("k").agg(
        *[F.count_if((F.col("y_true") == 1) & (F.col(name) <= F.col("k"))).alias(f"{name}_hits") for name in queues],
        F.count_if((F.col("raw") <= F.col("k")) & (F.col("calibrated") <= F.col("k"))).alias("shared_accounts"),
    )
    known = scores.agg(F.count_if(F.col("y_true") == 1).alias("known"))
    measures = [
        c for name in queues for c in (
            F.col(f"{name}_hits"), (F.col(f"{name}_hits") / F.col("k")).alias(f"{name}_precision"),
            F.coalesce(_ratio(F.col(f"{name}_hits"), F.col("known")), F.lit(0.0)).alias(f"{name}_recall"),
        )
    ]
    return per_k.crossJoin(known).select("k", *measures, "shared_accounts")  # one row of known positives


def brier_score(scores: DataFrame, calibrated_col: str = "calibrated_proba") -> DataFrame:
    """Mean squared probability error before and after calibration, and the improvement."""
    raw = F.avg(F.pow(F.col("y_proba") - F.col("y_true"), 2))
    cal = F.avg(F.pow(F.col(calibrated_col) - F.col("y_true"), 2))
    return scores.agg(raw.alias("brier_raw"), cal.alias("brier_calibrated")).withColumn(
        "improvement", F.col("brier_raw") - F.col("brier_calibrated")
    )


def score_quality(scores: DataFrame, name: str) -> DataFrame:
    """``metric`` and, in column ``name``, its value for ``scores``: average precision, ROC area, Brier
    score, and precision at each of ``SCORE_KS``."""
    brier = scores.agg(F.avg(F.pow(F.col("y_proba") - F.col("y_true"), 2)).alias("v"))
    found = average_precision(scores).select(F.lit("average_precision").alias("metric"), F.col("average_precision").alias(name))
    for metric, part in (("roc_auc", roc_auc(scores)), ("brier_score", brier)):
        found = found.union(part.select(F.lit(metric), F.col(part.columns[0])))
    at_k = score_precision_at_k(scores).select(F.concat(F.lit("precision_at_"), "k"), "precision")
    return found.union(at_k)


def precision_lift(rule_at_k: DataFrame, model_at_k: DataFrame) -> DataFrame:
    """Rule and model precision and recall per k with the precision ratio (infinite when only
    the rule's precision is 0, null when both are) and its ``3.1x`` text form."""
    j = rule_at_k.join(model_at_k, "k")
    rp, mp = F.col("rule_precision"), F.col("model_precision")
    lift = F.when(rp > 0, mp / rp).when(mp > 0, F.lit(float("inf")))
    text = F.when(F.isnull(lift), F.lit(None)).when(lift == float("inf"), F.lit("inf")).otherwise(
        F.concat(F.format_string("%.1f", lift), F.lit("x"))
    )
    return j.select(
        F.col("k").cast("int"), "rule_precision", "rule_recall", "model_precision", "model_recall",
        lift.alias("lift"), text.alias("lift_text"),
    ).orderBy("k")


def multi_rule_accounts(alerts: DataFrame, truth: DataFrame) -> DataFrame:
    """Accounts under at least two distinct rules: the sorted rules, their number, the sum of
    the account's severities and whether it is in ``truth``."""
    g = alerts.groupBy("account_id").agg(
        F.array_join(F.array_sort(F.collect_set("rule_name")), ",").alias("rules"),
        F.countDistinct("rule_name").cast("int").alias("rule_count"),
        F.sum("severity").alias("severity_sum"),
    )
    t = truth.select("account_id").distinct().withColumn("is_laundering_source", F.lit(True))
    return (
        g.filter(F.col("rule_count") >= 2)
        .join(t, "account_id", "left")
        .select("account_id", "rules", "rule_count", "severity_sum",
                F.coalesce("is_laundering_source", F.lit(False)).alias("is_laundering_source"))
    )
