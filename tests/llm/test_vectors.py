"""Whitened and clustered embeddings against plain versions."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from txnwatch.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster string, steps int"


def table(spark, vectors, schema=SCHEMA):
    return spark.createDataFrame([(i, v, "?", 0) for i, v in vectors], schema)


def random_vectors(n, width, seed):
    rng = np.random.default_rng(seed)
    middles = rng.normal(0, 0.3, (7, width))
    spread = np.linspace(0.4, 0.02, width)
    return (middles[rng.integers(0, 7, n)] + rng.normal(0, 1, (n, width)) * spread).astype(np.float32).tolist()


def odd_rows(width):
    good = [0.25] * width
    return [None, [], [None] * width, [math.nan, *good[1:]], [*good[1:], math.inf], good[:5]]


def plain_steps(vector):
    return [math.floor(256 * float(np.float32(c))) for c in vector]


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    good = random_vectors(600, 12, 3)
    rows = list(enumerate([*good, *good[:40], *([good[0]] * 200), *odd_rows(12)]))
    got = defaultdict(dict)
    for row in whitening.whitened_vectors(table(spark, rows)).collect():
        got[row.vec_id][row.component] = row
    x = np.array([plain_steps(v) for v in good])
    distinct = np.unique(x, axis=0)
    sums, n = distinct.sum(0), len(distinct)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert sorted(got) == list(range(840))
    want = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    signs = {c: math.copysign(1, got[0][c].whitened * want[0][c - 1]) for c in range(1, 5)}
    for i in range(600):
        for c in range(1, 5):
            row = got[i][c]
            assert (row.n, row.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True)))
            assert row.whitened * signs[c] == pytest.approx(want[i][c - 1], abs=1e-9)
            assert row.explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)
            assert row.identity_error < 1e-9
    assert got[600][1].whitened == got[0][1].whitened


def test_vectors_of_low_rank_have_fewer_components(spark):
    line = [(i, [i / 256, 2 * i / 256, 0.0]) for i in range(9)]
    rows = whitening.whitened_vectors(table(spark, line)).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 9 and rows[0].explained == pytest.approx(1)
    assert whitening.whitened_vectors(table(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])])).count() == 0
    assert whitening.whitened_vectors(table(spark, [])).count() == 0


def test_factor_and_rotation():
    rng = np.random.default_rng(0)
    for width, rank in ((1, 1), (6, 6), (9, 4), (5, 0)):
        half = rng.normal(size=(width, rank)) * 10.0 ** -np.arange(rank)
        scatter = half @ half.T
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape == (width, rank)
        assert np.allclose(factor @ factor.T, scatter, rtol=0, atol=1e-13)
        columns = whitening.orthogonal_columns(factor)
        values = np.linalg.svd(half, compute_uv=False) ** 2
        assert np.allclose((columns**2).sum(0), values[:rank], rtol=1e-6)


def test_deviations_stay_exact_or_become_null():
    rows = np.array([[3, -(1 << 20)], [1, 2]])
    assert whitening._deviations(rows, 10, [5, 7]) == [(30 - 5) ** 2 + (10 * (1 << 20) + 7) ** 2, 25 + 169]
    assert whitening._deviations(rows, 1 << 30, [0, 0]) == [None, 5 << 60 if 5 << 60 < 1 << 63 else None]


def plain_clusters(vectors, clusters, rounds):
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"2:{v[0]}".encode()).hexdigest())
    middles = [v[1] for v in order[:clusters]]
    for turn in range(rounds + 1):
        members, found = defaultdict(list), {}
        for i, x in vectors:
            far = [sum((a - b) ** 2 for a, b in zip(x, m, strict=True)) for m in middles]
            found[i] = far.index(min(far)), min(far)
            members[found[i][0]].append(x)
        if turn < rounds:
            middles = [[sum(c) // len(members[k]) for c in zip(*members[k], strict=True)] if members[k] else m
                       for k, m in enumerate(middles)]
    return found, middles


@pytest.mark.parametrize(("n", "clusters"), [(400, 12), (5, 9)])
def test_clusters_equal_plain_rounds(spark, n, clusters):
    good = random_vectors(n, 64, 5)
    good += [good[0]] * 30 + [[0.0] * 64, [c + 1 / 256 for c in good[1]]]
    rows = list(enumerate([*good, *odd_rows(64)]))
    want, middles = plain_clusters([(i, plain_steps(v)) for i, v in rows[: len(good)]], clusters, 5)
    got = centroids.clustered_vectors(table(spark, rows), clusters).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    assert len(got) == len(good)
    for row in got:
        assert row.inertia == sum(d for _, d in want.values())
        assert row.cluster_inertia == sum(d for c, d in want.values() if c == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, middles[row.cluster])).encode()).hexdigest()


def test_equal_distances_go_to_the_first_centroid_and_few_vectors_are_looked_up():
    edges = np.arange(0, 170, 10)[None, :].repeat(3, 0)
    middles = np.array([[0, 0, 0], [100, 0, 0], [100, 0, 0]])
    rows = np.array([[50, 0, 0], [51, 0, 0], [0, 159, 3]])
    tables = centroids.distance_tables(middles, edges)
    assert centroids.nearest(rows, centroids.approximations(rows, edges), middles, tables).tolist() == [0, 1, 0]
    least, largest = tables
    for row, cells in zip(rows, centroids.approximations(rows, edges), strict=True):
        for c, middle in enumerate(middles):
            low, high = (sum(t[j][cells[j]][c] for j in range(2)) for t in (least, largest))
            assert low <= ((row - middle) ** 2).sum() <= high


def test_tables_without_vectors_have_no_clusters(spark):
    assert centroids.clustered_vectors(table(spark, [])).count() == 0
    assert centroids.clustered_vectors(table(spark, list(enumerate(odd_rows(64))))).count() == 0
    assert centroids.clustered_vectors(table(spark, [(None, [0.5] * 64)])).first().distance == 0
