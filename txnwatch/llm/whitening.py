"""Whitening of embeddings by pivoted Cholesky and one-sided Jacobi.

Spark sums the centred scatter matrix over all distinct vectors.  The matrix has one row per
dimension, whatever the number of vectors, so its decomposition is done in one place.  Pivoted
Cholesky gives a triangular factor (up to the order of its rows) and stops at the matrix's rank.
One-sided Jacobi rotates the columns of that factor until they are orthogonal: their squared norms
are the eigenvalues, and the normalised columns the components.  The covariance matrix is never
squared or inverted, so small eigenvalues keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, kept_in_shared_folder
from .vectors import combined, finite, in_steps, matrix

#: Components that the stored embeddings are projected on.
COMPONENTS = 4
_EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What ``n`` distinct vectors with the exact ``sums`` say about all: unit ``components`` as columns and
    their eigenvalues (``variances``) in falling order, of the covariance with the trace ``total``."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    def projected(self, rows: np.ndarray) -> np.ndarray:
        """Rows centred, projected on the components and scaled to unit variance."""
        return (rows - np.array(self.sums) / self.n) @ self.components / np.sqrt(self.variances)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T == matrix`` and as many columns as the matrix has rank."""
    left = np.diag(matrix).astype(np.float64)
    least = len(matrix) * _EPSILON * left.max(initial=0.0)
    factor = np.zeros((len(matrix), 0))
    open_rows = np.ones(len(matrix), bool)
    while open_rows.any():
        pivot = int(np.argmax(np.where(open_rows, left, -np.inf)))
        if left[pivot] <= least:
            break
        column = np.where(open_rows, matrix[:, pivot] - factor @ factor[pivot], 0.0) / np.sqrt(left[pivot])
        column[pivot] = np.sqrt(left[pivot])
        factor = np.column_stack([factor, column])
        left = left - column**2
        open_rows[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until every two are orthogonal, longest first.

    A round turns disjoint pairs at once, and the rounds of a sweep bring every two columns together.
    """
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    seats = np.arange(columns.shape[1])
    half, turned = len(seats) // 2, True
    while turned:
        turned = False
        for _ in range(len(seats) - 1):
            a, b = seats[:half], seats[half:][::-1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(xy) > len(factor) * _EPSILON * np.sqrt(xx * yy)
            if skew.any():
                turned = True
                a, b, x, y = a[skew], b[skew], x[:, skew], y[:, skew]
                ratio = (yy - xx)[skew] / (2 * xy[skew])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    return columns[:, np.argsort(-(columns**2).sum(0), kind="stable")][:, : factor.shape[1]]


def fitted(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``distinct``, whose ``steps`` are vectors of whole numbers, each counted once.

    It has fewer components where the vectors span fewer dimensions, and is None without vectors.
    """
    counted = combined(distinct, lambda batch: np.append(matrix(batch["steps"]).sum(0), batch.num_rows), "long").tolist()
    if not counted:
        return None
    *sums, n = counted
    mean = np.array(sums) / n

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = matrix(batch["steps"]) - mean
        return centred.T @ centred

    covariance = combined(distinct, scatter, "double").reshape(len(sums), -1) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    norms = np.sqrt((columns**2).sum(0))
    return Whitening(n, sums, columns / norms, norms**2, float(np.trace(covariance)))


def identity_error(distinct: DataFrame, whitening: Whitening) -> float:
    """The largest difference between the covariance of the projected vectors and the identity."""

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        projected = whitening.projected(matrix(batch["steps"]))
        return projected.T @ projected

    k = len(whitening.variances)
    return float(np.abs(combined(distinct, scatter, "double").reshape(k, k) / whitening.n - np.eye(k)).max())


def _deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums of ``(n * x - sum)**2``; null where these exceed 64 bits."""
    widest = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
    if widest**2 * rows.shape[1] >= 1 << 63:
        rows, sums = rows.astype(object), np.array(sums, object)
    exact = ((n * rows - np.array(sums)) ** 2).sum(1).tolist()
    return [value if value < 1 << 63 else None for value in exact]


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding``) and component.

    Vectors are taken in whole steps of 1/256.  Left out are null vectors, those with a null or
    non-finite entry, and those of another length than most (at a tie, the longer ones stay).  Repeated
    vectors count once in the fit, and all their rows are returned.  The result has ``component`` from
    1, the size ``n`` of the fit, the exact squared ``deviation`` from its mean times ``n**2`` (null
    beyond 64 bits), the ``whitened`` coordinate, the share of variance ``explained``, and the
    ``identity_error`` of all coordinates.  It is empty if all vectors are equal, as these have no
    component.  Other columns are ignored.
    """
    kept = vectors.filter(finite("embedding") & (F.size("embedding") > 0)).select("vec_id", in_steps("embedding").alias("steps"))
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    lengths = kept.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kept = kept.filter(F.size("steps") == (lengths.length if lengths else 0))
    distinct = kept_in_shared_folder(kept.select("steps").distinct())
    fit = fitted(distinct, components)
    if fit is None or not len(fit.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, fit)
    k, explained = len(fit.variances), fit.variances / fit.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch["steps"])
            each = np.repeat(np.arange(len(rows)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), fit.n)), pa.array(_deviations(rows, fit.n, fit.sums), pa.int64()).take(pa.array(each)),
                    pa.array(fit.projected(rows).ravel()), pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return kept.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored embeddings on their first components."""
    return whitened_vectors(corpus_table(spark, data_dir, "embeddings"))
