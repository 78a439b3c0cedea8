"""Small tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np
import pytest

from txnwatch.operators import evaluation, modeling, quality, rules
from txnwatch.sources import corpus
from txnwatch.sources import transfers as tsrc

from .rows import T0, transfer, transfers

HOUR = dt.timedelta(hours=1)


def values(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_headers_become_snake_names_with_two_accounts(spark):
    raw = spark.createDataFrame([tuple("abcdefg")], ["Timestamp", "From Bank", "Account", " To Bank ", "Account.1", "Amount Paid", "x"])
    assert tsrc.normalize_columns(raw.toDF(*raw.columns[:4], "Account4", *raw.columns[5:])).columns == [
        "timestamp", "from_bank", "account_from", "to_bank", "account_to", "amount_paid", "x",
    ]
    assert tsrc.normalize_columns(raw.toDF(*raw.columns[:4], "Account", *raw.columns[5:])).first().account_to == "e"


def test_all_rules_stack_alerts_by_severity(spark):
    rows = [transfer("fan", f"r{i}", 10_000, T0 + i * HOUR) for i in range(12)]  # fan-out: 12 receivers, filled at the 8th
    rows += [transfer(f"s{i}", "sink", 5) for i in range(20)]  # fan-in: 20 senders
    rows += [transfer("a", "b", 2_000), transfer("b", "a", 3_000, T0 + HOUR)]  # a round trip
    got = rules.all_rules(transfers(spark, rows))
    by_rule = {r.rule_name: r for r in got.collect()}
    assert set(by_rule) == {"fan_out", "fan_in", "cycle"}
    assert (by_rule["fan_out"].account_id, by_rule["fan_out"].destination_count, by_rule["fan_out"].severity) == ("70:fan", 8, 1.0)
    assert (by_rule["fan_in"].source_count, by_rule["fan_in"].severity, by_rule["fan_in"].destination_count) == (20, 2.5, None)
    assert (by_rule["cycle"].account_id, by_rule["cycle"].cycle_partner) == ("70:a", "70:b")
    severities = [r.severity for r in got.collect()]
    assert severities == sorted(severities, reverse=True)


def test_repeated_values_and_orphans_are_named(spark):
    table = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,), ("a",), ("c",)], "id string")
    assert values(quality.check_unique(table, "id", "t"), "table_name", "column_name", "value", "occurrences") == [("t", "id", "a", 3)]
    parents = spark.createDataFrame([("a",), ("a",), ("B",), (None,)], "key string")
    assert sorted(values(quality.check_relationship(table, "id", parents, "key"), "id")) == [("b",), ("c",)]


def test_queue_ranks_fall_with_the_score_and_ties_follow_the_account(spark):
    rng = np.random.default_rng(1)
    amount = [0.0, 0.0, *(rng.random(118) * 100).tolist()]
    rows = [(f"a{i:03d}", int(x > 50), *[x if c == "total_amount_sent" else 0.0 for c in modeling.INPUT_COLUMNS]) for i, x in enumerate(amount)]
    table = spark.createDataFrame(rows, "account_id string, label int, " + ", ".join(f"{c} double" for c in modeling.INPUT_COLUMNS))
    model = modeling.train_scorer(table.filter("account_id >= 'a060'"), trees=5)
    queue = modeling.score_accounts(model, table.filter("account_id < 'a060'")).orderBy("queue_rank").collect()
    assert [r.queue_rank for r in queue] == list(range(1, 61))
    assert [(-r.y_proba, r.account_id) for r in queue] == sorted((-r.y_proba, r.account_id) for r in queue)
    scores = spark.createDataFrame([(r.account_id, r.y_true, r.y_proba) for r in queue], "account_id string, y_true int, y_proba double")
    assert evaluation.roc_auc(scores).first()[0] > 0.9  # accounts the model has not seen


SHAP = "account_id string, feature string, feature_value double, contribution double, base_value double"


def test_probability_error_and_lift(spark):
    scores = spark.createDataFrame([(1, 0.5, 1.0), (0, 0.5, 0.5)], "y_true int, y_proba double, calibrated_proba double")
    assert tuple(evaluation.brier_score(scores).first()) == (0.25, 0.125, 0.125)
    rule = spark.createDataFrame([(10, 0.2, 0.1), (50, 0.0, 0.0), (99, 0.0, 0.0)], "k int, rule_precision double, rule_recall double")
    model = spark.createDataFrame([(10, 0.5, 0.3), (50, 0.1, 0.4), (99, 0.0, 0.0)], "k int, model_precision double, model_recall double")
    assert values(evaluation.precision_lift(rule, model), "k", "lift", "lift_text") == [(10, 2.5, "2.5x"), (50, math.inf, "inf"), (99, None, None)]


def test_pages_of_each_pdf_are_joined(spark):
    when = dt.datetime(2024, 1, 1)
    files = [("file:/data/guidance/a.pdf", when, 5, b"1|two"), ("file:/data/guidance/b.txt", when, 1, b"x"), ("file:/data/guidance/c.PDF.bak", when, 1, b"y"), ("file:/data/guidance/d.pdf", when, 0, b"")]
    table = spark.createDataFrame(files, "path string, modified_at timestamp_ntz, length bigint, content binary")
    got = corpus.extract_pdf_text(table, lambda content: content.decode().split("|") if content else [])
    assert sorted(values(got, "file_name", "stem", "pages", "text")) == [("a.pdf", "a", 2, "1\n\ntwo"), ("d.pdf", "d", 0, "")]
