"""Near-duplicate documents by an inverted join on MinHash signatures.

1. Each text becomes a set of 5-word shingles and a signature of 32 coordinates.  Texts with
   equal sets are one class from here on; only its smallest document id is compared.
2. Classes are posted under each (coordinate, value) pair.  Two similar sets agree in at least
   ``match_threshold`` coordinates, so a class sharing fewer pairs with anyone is done.  The rest
   are posted under their rarest pairs only: two classes that agree often enough must meet
   there (prefix filtering), and values that half the corpus shares are never joined on.
3. Within a posting, agreeing coordinates are counted for pairs that are not connected yet;
   connected pairs are skipped.  This gives candidate clusters, not all pairs.
4. Inside each candidate cluster the links are confirmed on the full shingle sets.
5. Connected components of the confirmed links give each document its group.

Postings and clusters larger than a block are dealt out as pairs of blocks, so that no task
holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.components import connected_components
from .arrays import distinct_by_text, shingles, slices
from .tables import corpus_table, kept_in_shared_folder, whole_groups

COORDINATES = 32
#: Classes of one posting or cluster that are compared in one task: two blocks of this size.
BLOCK = 512
#: Shingles compared at once when sets are intersected.
COLUMNS = 4096

_SEEDS = np.random.default_rng(17).integers(1 << 62, 1 << 63, (2, COORDINATES), dtype=np.uint64)


def match_threshold(similarity: float, coordinates: int = COORDINATES, missed: float = 1e-6) -> int:
    """The most agreeing coordinates to ask for so that a pair exactly as similar as
    ``similarity`` is missed with a probability of at most ``missed``."""
    below = 0.0
    for k in range(coordinates + 1):
        below += comb(coordinates, k) * similarity**k * (1 - similarity) ** (coordinates - k)
        if below > missed:
            return max(k, 1)
    return coordinates


def _signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text and coordinate, the coordinate's number above its smallest 32-bit hash."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, COORDINATES), np.int64)
    for k in range(COORDINATES):
        hashed = ((values ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint64(1))) >> np.uint64(32)
        if len(filled):
            least = np.minimum.reduceat(hashed, bounds[filled]).astype(np.int64)
            out[filled, k] = least | np.int64(k << 32)
    return out


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            values, bounds = shingles(texts.lowered())
            sets = distinct_by_text(values, bounds)
            signature = _signatures(values, bounds)
            ends = np.arange(0, signature.size + 1, COORDINATES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(texts.first, texts.last - texts.first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(signature.ravel())),
                ],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )


def _dealt(rows: DataFrame, members: Column, *keys: str) -> DataFrame:
    """Rows of each key with the block pair they are compared in (``block_a``, ``block_b``); keys
    of more than ``BLOCK`` members have several, and each two of their rows meet in one."""
    blocks = F.greatest(F.ceil(members / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("_blocks")).cast("int")
    others = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("_blocks") - 1), F.col("_own"))
    )
    dealt = rows.withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_other", F.explode(others))
    dealt = dealt.withColumn("block_a", F.least("_own", "_other")).withColumn("block_b", F.greatest("_own", "_other"))
    order = [*keys, "block_a", "block_b"]
    return dealt.drop("_blocks", "_own", "_other").repartition(*order).sortWithinPartitions(*order)


class _Groups:
    """Rows of a task that are linked so far; each group is named by its smallest row."""

    def __init__(self, n: int) -> None:
        self.of = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.of, np.maximum(x, y), np.minimum(x, y))
            while (self.of[self.of] != self.of).any():
                self.of = self.of[self.of]


def _stars(ids: np.ndarray, groups: _Groups) -> pa.RecordBatch:
    linked = np.flatnonzero(groups.of != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[groups.of[linked]])], names=["a", "b"])


def _group_numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(table.num_rows, bool)
    for key in keys:
        values = table[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(changed)


def _agreeing(threshold: int):
    keys = ["pair", "block_a", "block_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            posting = _group_numbers(table, keys)
            ids, row = np.unique(table["rep"].to_numpy(), return_inverse=True)
            pairs = table["pairs"].combine_chunks()
            flat, ends = pairs.flatten().to_numpy(), pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
            # A coordinate that nobody shares is absent from the row and agrees with none.
            values = np.repeat(-1 - np.arange(table.num_rows)[:, None], COORDINATES, 1)
            values[np.repeat(np.arange(table.num_rows), np.diff(ends)), flat >> 32] = flat
            groups = _Groups(len(ids))
            distance, open_rows = 1, np.arange(table.num_rows)
            while True:
                open_rows = open_rows[open_rows + distance < table.num_rows]
                open_rows = open_rows[posting[open_rows] == posting[open_rows + distance]]
                if not len(open_rows):
                    break
                a = open_rows[groups.of[row[open_rows]] != groups.of[row[open_rows + distance]]]
                for part in np.array_split(a, len(a) // 65536 + 1):
                    hits = part[(values[part] == values[part + distance]).sum(1) >= threshold]
                    groups.link(row[hits], row[hits + distance])
                distance += 1
            yield _stars(ids, groups)

    return run


def _confirmed(percent: int):
    keys = ["cluster", "block_a", "block_b"]

    def links(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets whose intersection is at least ``percent`` of their union."""
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = uses > 1
        number = np.cumsum(shared) - 1
        keep = shared[column]
        owner, column = owner[keep], number[column[keep]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, int(shared.sum()), COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has @ has.T
        common = common.astype(np.int64)
        union = sizes[:, None] + sizes[None, :] - common
        return np.nonzero(np.triu(100 * common >= percent * union, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            cluster = _group_numbers(table, keys)
            ids = table["rep"].to_numpy()
            sets: list[np.ndarray] = []
            for texts in slices(table["text"]):
                sets += distinct_by_text(*shingles(texts.lowered()))
            starts = np.flatnonzero(np.diff(cluster, prepend=-1))
            groups = _Groups(len(ids))
            for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
                if b - a > 1:
                    x, y = links(sets[a:b])
                    groups.link(x + a, y + a)
            yield _stars(ids, groups)

    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of 5-word
    shingles (A-Z in lower case; a shorter text is one shingle).  ``component_id`` is the smallest
    document id reachable over links, and ``kept`` marks the document with that id.  Null or
    empty texts have no shingles and stand alone.  Rows that repeat a ``doc_id`` get the same
    group if their texts are linked; rows without an id never join a group and are kept, with a
    null ``component_id``.  Other columns are ignored.
    """
    threshold = match_threshold(percent / 100)
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = kept_in_shared_folder(
        narrow.mapInArrow(_fingerprint, "doc_id long, n_shingles long, set_key binary, signature array<long>")
    )
    classes = kept_in_shared_folder(
        prints.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.min("signature").alias("signature"))
    )
    posted = classes.select("rep", F.explode("signature").alias("pair"))
    shared = posted.groupBy("pair").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    prefixes = (
        posted.join(shared, "pair")
        .groupBy("rep")
        .agg(F.sort_array(F.collect_list(F.struct("members", "pair"))).alias("posts"))
        .filter(F.size("posts") >= threshold)
        .select(
            "rep",
            F.col("posts.pair").alias("pairs"),
            F.inline(F.slice("posts", F.lit(1), F.size("posts") - (threshold - 1))),
        )
    )
    candidates = connected_components(
        _dealt(prefixes, F.col("members"), "pair")
        .select("pair", "block_a", "block_b", "rep", "pairs")
        .mapInArrow(_agreeing(threshold), "a long, b long"),
        "a",
        "b",
    )
    clustered = candidates.select(F.col("node").alias("rep"), F.col("component").alias("cluster"))
    clustered = clustered.unionAll(clustered.select("cluster", "cluster").distinct())
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    texts = narrow.join(clustered.join(sizes, "cluster"), F.col("doc_id") == F.col("rep"))
    links = connected_components(
        _dealt(texts, F.col("members"), "cluster")
        .select("cluster", "block_a", "block_b", "rep", "text")
        .mapInArrow(_confirmed(percent), "a long, b long"),
        "a",
        "b",
    )
    named = classes.join(links, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return prints.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document, at a similarity of 0.85."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
