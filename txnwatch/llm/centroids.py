"""Clusters of vectors around centroids, found through a vector-approximation file.

Each entry of a vector is rounded to one of a few cells of its dimension, and two cells share a byte.
For given centroids, lookup tables hold the least and largest squared distance between every cell
and every centroid.  Their sums over a vector's bytes bound its distance from each centroid.  Most
centroids are ruled out that way, and the full vector is looked up only where the intervals of
several centroids overlap.  All numbers are whole, so bounds and distances are exact.

Vectors stay where they are: a round is one pass over the stored table, and tasks send the sums and
counts of their clusters only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, kept_in_shared_folder
from .vectors import STEPS, combined, finite, in_steps, matrix

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
#: Cells of a dimension; two of them make a byte.
CELLS = 16
#: Entries in steps are smaller than this in size, so that squared distances fit 64 bits.
LARGEST = 1 << 24
#: Vectors whose intervals are compared at once.
_ROWS = 2048


def cell_edges(vectors: DataFrame) -> np.ndarray:
    """Per dimension the first entry of each cell and the end of the last one, over the range of all
    vectors.  The edges decide how often full vectors are needed, never a result."""
    ends = combined(vectors, lambda b: np.vstack([-matrix(b["steps"]).min(0), matrix(b["steps"]).max(0)]), "long", "max")
    if not len(ends):
        return np.zeros((0, CELLS + 1), np.int64)
    first, end = -ends.reshape(2, -1)[0], ends.reshape(2, -1)[1] + 1
    return first[:, None] + (end - first)[:, None] * np.arange(CELLS + 1) // CELLS


def approximations(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cells of every vector, two to a byte; an odd last dimension has a byte of its own."""
    cells = np.zeros((len(rows), len(edges) + len(edges) % 2), np.uint8)
    for j, starts in enumerate(edges):
        cells[:, j] = np.searchsorted(starts[1:-1], rows[:, j], "right")
    return cells[:, ::2] * CELLS + cells[:, 1::2]


def _with_cells(vectors: DataFrame, edges: np.ndarray) -> DataFrame:
    """``vectors`` with ``cells``, the bytes of their approximation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = approximations(matrix(batch["steps"]), edges).view(np.int8)
                ends = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "cells"])

    return vectors.mapInArrow(run, vectors.select("*", F.array().cast("array<tinyint>").alias("cells")).schema)


def distance_tables(centroids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest squared distance from every centroid, by byte position and byte."""
    first, last, at = edges[:, :-1, None], edges[:, 1:, None] - 1, centroids.T[:, None, :]
    least = np.maximum(np.maximum(first - at, at - last), 0) ** 2
    largest = np.maximum(np.abs(at - first), np.abs(last - at)) ** 2
    tables = []
    for table in (least, largest):
        if len(edges) % 2:
            table = np.concatenate([table, np.zeros_like(table[:1])])
        tables.append((table[::2, :, None] + table[1::2, None, :]).reshape(len(table) // 2, CELLS * CELLS, table.shape[2]))
    return tables[0], tables[1]


def nearest(rows: np.ndarray, cells: np.ndarray, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of every vector; of equally near ones the first."""
    out = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _ROWS):
        part = cells[start : start + _ROWS]
        least, largest = (sum(table[j][part[:, j]] for j in range(part.shape[1])) for table in tables)
        possible = least <= largest.min(1)[:, None]
        out[start : start + _ROWS] = possible.argmax(1)
        unsure = np.flatnonzero(possible.sum(1) > 1)
        row, centroid = np.nonzero(possible[unsure])
        exact = np.full((len(unsure), len(centroids)), np.iinfo(np.int64).max)
        exact[row, centroid] = ((rows[start + unsure[row]] - centroids[centroid]) ** 2).sum(1)
        out[start + unsure] = exact.argmin(1)
    return out


def _cluster_sums(batch: pa.RecordBatch, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per centroid the sum of its vectors and, last, their number."""
    rows = matrix(batch["steps"])
    of = nearest(rows, matrix(batch["cells"]).view(np.uint8), centroids, tables)
    return np.array([np.append(rows[of == c].sum(0), (of == c).sum()) for c in range(len(centroids))])


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of their vectors, rounded down; empty ones stay."""
    tables = distance_tables(centroids, edges)
    found = combined(vectors, lambda batch: _cluster_sums(batch, centroids, tables), "long").reshape(len(centroids), -1)
    sums, counts = found[:, :-1], found[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def assigned(vectors: DataFrame, centroids: np.ndarray, edges: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` (squared) for every vector."""
    tables = distance_tables(centroids, edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch["steps"])
                of = nearest(rows, matrix(batch["cells"]).view(np.uint8), centroids, tables)
                far = ((rows - centroids[of]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(of.astype(np.int32)), pa.array(far)], names=["vec_id", "cluster", "distance"]
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, cluster int, distance long")


def clustered_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """The cluster of every row of ``vectors`` (``vec_id, embedding``) after ``rounds`` rounds.

    Only vectors of 64 entries, none null or non-finite, are kept, in whole steps of 1/256; entries of
    65,536 or more in size are an error.  The first centroids are the vectors whose SHA-256 of
    ``seed:vec_id`` is smallest; rows without an id come last, and equal ids are ordered by vector.
    With fewer vectors than ``clusters`` each one starts a cluster.  A vector equally near to several
    centroids joins the one of smallest number.

    The result has the squared ``distance`` to the final centroid, ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all vectors), and ``centroid_sha256`` of the
    centroid's entries, joined by commas.  Other columns are ignored.
    """
    size = F.size("embedding") == DIMENSIONS
    kept = vectors.filter(finite("embedding") & size).select("vec_id", in_steps("embedding").alias("steps"))
    fits = F.forall("steps", lambda x: F.abs(x) < LARGEST)
    message = F.lit(f"an embedding has an entry of {LARGEST // STEPS} or more in size")
    kept = kept.withColumn("steps", F.when(fits, F.col("steps")).otherwise(F.raise_error(message)).cast("array<int>"))
    edges = cell_edges(kept)
    stored = kept_in_shared_folder(_with_cells(kept, edges))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(order.asc_nulls_last(), "steps").select("steps").limit(clusters).collect()
    centroids = np.array([row.steps for row in first], np.int64).reshape(len(first), len(edges))
    for _ in range(rounds if first else 0):
        centroids = moved_centroids(stored, centroids, edges)
    placed = kept_in_shared_folder(assigned(stored, centroids, edges))
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each centroid
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    totals = vectors.sparkSession.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", *totals.columns[1:])


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every stored embedding."""
    return clustered_vectors(corpus_table(spark, data_dir, "embeddings"))
