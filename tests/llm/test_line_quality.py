"""The line classifier on made-up good and bad documents it was not trained on."""

from __future__ import annotations

import itertools
import random

import numpy as np

from txnwatch.llm import line_quality


def document(good: bool, rng: random.Random) -> str:
    lines = ["the usual header stands here."]
    for _ in range(rng.randrange(1, 9)):
        words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(4, 25))]
        lines.append(" ".join(words) + "." if good else " ".join(f"{w}###" for w in words))
    return "\n".join(lines)


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(3)
    texts = [document(i % 3 > 0, rng) for i in range(300)]
    model = line_quality.trained(texts[:200], [int(i % 3 > 0) for i in range(200)])
    rows = [(i, t, 5) for i, t in enumerate([*texts[200:], None, "", "\n \n"], 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    scores = {r.doc_id: r.score for r in line_quality.with_quality_scores(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert line_quality.with_quality_scores(docs.limit(0), model).count() == 0


def test_marginals_equal_a_sum_over_all_labellings():
    push, follow = np.array([0.3, -1.2, 2.0, 0.1, -0.4]), np.array([0.7, 0.2])
    bounds = np.array([0, 3, 3, 5])
    got, pairs = line_quality._marginals(push, follow, bounds)
    for a, b in ((0, 3), (3, 5)):
        total, good, stay = 0.0, np.zeros(b - a), np.zeros((b - a, 2))
        for labels in itertools.product((0, 1), repeat=b - a):
            w = np.exp(sum(p for p, y in zip(push[a:b], labels, strict=True) if y) + sum(follow[x] for x, y in itertools.pairwise(labels) if x == y))
            total += w
            good += w * np.array(labels)
            for i in range(1, b - a):
                stay[i] += w * np.array([labels[i - 1] == labels[i] == 0, labels[i - 1] == labels[i] == 1])
        assert np.allclose(got[a:b], good / total) and np.allclose(pairs[a:b], stay / total)
