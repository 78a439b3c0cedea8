"""Laws of the scoring jobs: input roles, the split, reloading, calibration and attributions,
plus metric values worked out by hand."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from txnwatch.operators import evaluation, features, modeling
from txnwatch.operators.staging import stage_transfers
from txnwatch.sources.transfers import read_transfers


@pytest.fixture(scope="module")
def matrix(spark, sf0001):
    feat = features.account_features(stage_transfers(read_transfers(spark, f"{sf0001}/transfers.parquet")))
    return modeling.impute_features(modeling.feature_matrix(feat)).cache()


@pytest.fixture(scope="module")
def trained(spark, matrix, tmp_path_factory):
    split = modeling.stratified_split(matrix)
    parts = matrix.join(split.select("account_id", "split"), "account_id")
    train = parts.filter("split = 'train'").drop("split")
    test = parts.filter("split = 'test'").drop("split")
    path = str(tmp_path_factory.mktemp("model") / "scorer")
    model = modeling.train_scorer(train, path, trees=6, depth=3)
    return model, path, train, test


def test_inputs_reject_leaks_and_unknown_columns(matrix):
    cols = [*modeling.ROLES, *modeling.INPUT_COLUMNS]
    modeling.check_roles(cols)
    with pytest.raises(ValueError, match="surprise"):
        modeling.check_roles([*cols, "surprise"])
    with pytest.raises(ValueError, match="laundering_txn_count_sent"):
        modeling.check_roles(cols, [*modeling.INPUT_COLUMNS, "laundering_txn_count_sent"])
    with pytest.raises(ValueError, match="account_id"):
        modeling.check_roles(cols[1:])
    assert len(modeling.INPUT_COLUMNS) == 25


def test_split_is_stratified_and_reproducible(matrix):
    a = {r.account_id: (r.label, r.split) for r in modeling.stratified_split(matrix, seed=7).collect()}
    b = {r.account_id: (r.label, r.split) for r in modeling.stratified_split(matrix, seed=7).collect()}
    assert a == b
    assert len(a) == matrix.count()
    for label in (0, 1):
        n = sum(1 for v in a.values() if v[0] == label)
        t = sum(1 for v in a.values() if v == (label, "test"))
        assert abs(t - 0.2 * n) <= 1
    assert sum(1 for v in a.values() if v[1] == "test") == math.ceil(0.2 * len(a))


def test_reloaded_model_scores_the_same(spark, trained):
    model, path, _, test = trained
    first = {r.account_id: r.y_proba for r in modeling.probabilities(model, test).collect()}
    again = {r.account_id: r.y_proba for r in modeling.probabilities(PipelineModel.load(path), test).collect()}
    assert first == again
    assert all(0.0 <= p <= 1.0 for p in first.values())


def _conditional(tree, x, known):
    """Expected tree output given the features in ``known``, averaging others by cover."""

    def go(j):
        if tree.left[j] < 0:
            return tree.value[j]
        f = int(tree.feature[j])
        if f in known:
            return go(tree.left[j] if x[f] <= tree.threshold[j] else tree.right[j])
        lc, rc = tree.left[j], tree.right[j]
        return (tree.cover[lc] * go(lc) + tree.cover[rc] * go(rc)) / tree.cover[j]

    return go(0)


def test_calibration_is_monotone_and_bounded(spark, trained, tmp_path):
    _, _, train, test = trained
    model, isotonic = str(tmp_path / "m"), str(tmp_path / "iso")
    modeling.train_calibrated(train, model, isotonic, trees=4, depth=3)
    out = modeling.calibrated_scores(test, model, isotonic)
    rows = sorted((r.raw_proba, r.calibrated_proba) for r in out.collect())
    assert rows and all(0.0 <= c <= 1.0 for _, c in rows)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(rows, rows[1:]))


def test_isotonic_map_pools_adjacent_violators(spark):
    scores = spark.createDataFrame(
        [("a", 0.1, 0), ("b", 0.2, 1), ("c", 0.3, 0), ("d", 0.4, 1)], "account_id string, score double, y_true int"
    )
    got = [(r.score, r.calibrated) for r in modeling.isotonic_map(scores).orderBy("score").collect()]
    assert got == [(0.1, 0.0), (0.2, 0.5), (0.3, 0.5), (0.4, 1.0)]


@pytest.fixture()
def four_scores(spark):
    return spark.createDataFrame(
        [("a", 0, 0.1), ("b", 0, 0.4), ("c", 1, 0.35), ("d", 1, 0.8)], "account_id string, y_true int, y_proba double"
    )


def test_average_precision_and_roc_area(four_scores):
    assert evaluation.average_precision(four_scores).collect()[0][0] == pytest.approx(0.8333333333)
    assert evaluation.roc_auc(four_scores).collect()[0][0] == pytest.approx(0.75)


def test_precision_at_k_divides_by_k(four_scores):
    got = {r.k: (r.precision, r.recall) for r in evaluation.score_precision_at_k(four_scores, (1, 2, 10)).collect()}
    assert got == {1: (1.0, 0.5), 2: (0.5, 0.5), 10: (0.2, 1.0)}


def test_queues_before_and_after_calibration(spark):
    scores = spark.createDataFrame(
        [("a", 0, 0.9, 0.5), ("b", 1, 0.8, 0.6), ("c", 1, 0.7, 0.5), ("d", 0, 0.1, 0.0)],
        "account_id string, y_true int, raw_proba double, calibrated_proba double",
    )
    got = {r.k: tuple(r)[1:] for r in evaluation.calibrated_precision_at_k(scores, (1, 2, 10)).collect()}
    assert got == {
        1: (0, 0.0, 0.0, 1, 1.0, 0.5, 0),
        2: (1, 0.5, 0.5, 1, 0.5, 0.5, 2),
        10: (2, 0.2, 1.0, 2, 0.2, 1.0, 4),
    }


def test_classification_report_of_five_accounts(spark):
    scores = spark.createDataFrame(
        [("a", 1, 0.9), ("b", 1, 0.2), ("c", 0, 0.7), ("d", 0, 0.1), ("e", 0, 0.3)], "account_id string, y_true int, y_proba double"
    )
    assert evaluation.confusion_matrix(scores).first().asDict() == {"tn": 2, "fp": 1, "fn": 1, "tp": 1}
    got = {r.label: (r.precision, r.recall, r.f1, r.support) for r in evaluation.classification_report(scores).collect()}
    assert got["0"] == pytest.approx((2 / 3, 2 / 3, 2 / 3, 3)) and got["1"] == pytest.approx((0.5, 0.5, 0.5, 2))
    assert got["accuracy"] == pytest.approx((0.6, 0.6, 0.6, 5))
    assert got["macro avg"] == pytest.approx((7 / 12, 7 / 12, 7 / 12, 5)) and got["weighted avg"] == pytest.approx((0.6, 0.6, 0.6, 5))


def test_training_stores_no_places_of_accounts_in_trees(spark):
    assert not modeling.scorer_pipeline().getStages()[-1].getCacheNodeIds()
