"""Search by text against plain Python, on a small vocabulary and on the stored tables."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from txnwatch.plans import jobs


def test_backlog_matches_a_full_scan(spark, sf001):
    got = jobs.search_guidance_by_text(spark, sf001).toPandas().sort_values(["question_id", "rank"])
    terms = pd.read_parquet(f"{sf001}/encoder_terms.parquet").set_index("term")["embedding"]
    index = pd.read_parquet(f"{sf001}/chunk_vectors.parquet")
    matrix, ids = np.vstack(index["embedding"]).astype(np.float64), index["chunk_id"].to_numpy()
    lowered = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = []
    for question in pd.read_parquet(f"{sf001}/analyst_questions.parquet").sort_values("question_id").itertuples():
        known = [terms[t].astype(np.float64) for t in re.findall("[a-z]+|[0-9]", (question.question_text or "").translate(lowered)) if t in terms]
        if known:
            vector = np.sum(known, axis=0)
            distance = ((matrix - vector / np.sqrt((vector**2).sum())) ** 2).sum(axis=1)
            expected += [(question.question_id, rank, distance[i]) for rank, i in enumerate(np.lexsort((ids, distance))[:5], 1)]
    assert list(zip(got["question_id"], got["rank"])) == [e[:2] for e in expected]
    assert np.allclose(got["distance"], [e[2] for e in expected], rtol=1e-9)


def test_alerts_find_guidance_by_rule_and_metric(spark, sf0001):
    got = jobs.retrieve_for_alert(spark, sf0001).toPandas()
    alerts = jobs.fct_alerts(spark, sf0001).toPandas()
    assert len(got) == 5 * len(alerts) and set(got["alert_key"]) == set(alerts["alert_key"])
    assert got["alert_text"].str.fullmatch(r"Account with [a-z ]+: \d+").all()
    assert (got.groupby("alert_text")["chunk_id"].nunique() == 5).all()
