"""Results of the scorer are stored completely, over a small history that the test builds."""

from __future__ import annotations

import datetime as dt
import functools
import random

import pytest

from txnwatch.operators import evaluation, modeling
from txnwatch.plans import jobs

from .rows import transfer, transfers


@pytest.fixture()
def history(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(modeling, "train_scorer", functools.partial(modeling.train_scorer, trees=3))
    rng = random.Random(5)
    rows = [
        transfer(f"a{rng.randrange(60)}", f"a{rng.randrange(60)}", rng.randrange(9_000), dt.datetime(2024, 3, 4) + dt.timedelta(hours=rng.randrange(430)),
                 label=int(rng.random() < 0.05))
        for _ in range(900)
    ]
    transfers(spark, rows).write.parquet(f"{scratch_dir}/transfers.parquet")
    return scratch_dir


def test_saved_results_are_whole(spark, history):
    saved = {r.artefact: r for r in jobs.save_model_results(spark, history).collect()}
    split = spark.read.parquet(saved["splits"].path)
    tested = {r.account_id for r in split.filter("split = 'test'").collect()}
    assert split.count() == saved["splits"].rows == 60 and 8 <= len(tested) <= 16
    scores = spark.read.parquet(saved["predictions"].path)
    assert {r.account_id for r in scores.collect()} == tested and saved["predictions"].rows == len(tested)
    assert saved["attributions"].rows == len(tested) * len(modeling.INPUT_COLUMNS)
    assert saved["lift"].rows == len(evaluation.RULE_KS)


def test_a_later_period_is_scored_by_a_model_that_never_saw_it(spark, history):
    training, test = (dt.date(2024, 3, 4), dt.date(2024, 3, 15)), (dt.date(2024, 3, 16), dt.date(2024, 3, 21))
    rows = jobs.score_later_period(spark, history, training, test).collect()
    later = [r for r in spark.read.parquet(f"{history}/transfers.parquet").collect() if r.timestamp >= dt.datetime(2024, 3, 16)]
    ends = {f"70:{name}" for r in later for name in (r.account_from, r.account_to)}
    labelled = {f"70:{name}" for r in later if r.is_laundering for name in (r.account_from, r.account_to)}
    assert {r.account_id for r in rows} == ends and {r.account_id for r in rows if r.y_true} == labelled
    assert sorted(r.queue_rank for r in rows) == list(range(1, len(rows) + 1))
    again = jobs.score_later_period(spark, history, training, (dt.date(2024, 3, 18), test[1]))
    assert again.count() and jobs.tsrc.is_stored(spark, jobs.model_store(spark, history, "scorer_2024-03-04_2024-03-15") + "/metadata")
