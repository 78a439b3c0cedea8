"""Documents that contain test items, by size-partitioned MinHash containment search.

Test items are short and documents long, so the similarity of the whole sets says little.  Items
are partitioned by the number of their 5-word shingles, in powers of two.  For a partition of
items with ``s`` to ``2 s`` shingles a document is cut into blocks of ``s`` shingles, and every
three neighbouring blocks form a window; an item anywhere in the document lies within one of them.
An item and a window that agree in a MinHash coordinate are a candidate, and the candidate is
verified by counting the item's shingles in the whole document.

A 48-coordinate signature misses an item whose share in a window is as low as the smallest
possible one, a quarter, with a chance of about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import Texts, distinct_by_text, shingles, slices
from .tables import corpus_table

COORDINATES = 48
#: Test items are sent to the executors in blocks of about this many characters.
BLOCK_CHARS = 16 << 20

_SEEDS = np.random.default_rng(23).integers(1 << 62, 1 << 63, (2, COORDINATES), dtype=np.uint64)


def _hashed(values: np.ndarray, k: int) -> np.ndarray:
    return ((values ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint64(1))) >> np.uint64(32)


class _Partition:
    """The items of one size class and, per coordinate, their smallest hashes in order."""

    def __init__(self, items: np.ndarray, sets: list[np.ndarray]) -> None:
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        flat = np.concatenate(sets)
        self.least, self.items = [], []
        self.mask = np.uint64((1 << (8 * len(items)).bit_length()) - 1)
        self.filter = np.zeros((COORDINATES, int(self.mask) + 1), bool)
        for k in range(COORDINATES):
            least = np.minimum.reduceat(_hashed(flat, k), ends[:-1])
            order = np.argsort(least)
            self.least.append(least[order])
            self.items.append(items[order])
            self.filter[k, least & self.mask] = True

    def agreeing(self, k: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items with the same smallest hash in coordinate ``k``."""
        maybe = np.flatnonzero(self.filter[k, windows & self.mask])
        a = np.searchsorted(self.least[k], windows[maybe], "left")
        counts = np.searchsorted(self.least[k], windows[maybe], "right") - a
        at = np.arange(counts.sum()) + np.repeat(a - np.cumsum(counts) + counts, counts)
        return np.repeat(maybe, counts), self.items[k][at]


class ItemIndex:
    """A block of test items, ready to be searched for in slices of documents."""

    def __init__(self, ids: list[int], texts: list[str | None]) -> None:
        self.ids, self.sets = np.array(ids, np.int64), []
        for part in slices(pa.array(texts, pa.large_string())):
            self.sets += distinct_by_text(*shingles(part.lowered()))

    def __getstate__(self) -> dict:
        return {"ids": self.ids, "sets": self.sets}  # each worker hashes the items itself

    @cached_property
    def partitions(self) -> dict[int, _Partition]:
        """Items by the power of two at or below their number of shingles."""
        size = np.array([len(s) for s in self.sets], np.int64)
        level = np.where(size > 0, np.log2(np.maximum(size, 1)).astype(int), -1)
        members = {p: np.flatnonzero(level == p) for p in sorted(set(level[level >= 0].tolist()))}
        return {p: _Partition(items, [self.sets[i] for i in items]) for p, items in members.items()}

    def matches(self, texts: Texts, percent: int) -> Iterator[tuple[int, int, int]]:
        """Row in the slice, item number and count of the item's shingles in the text, for every
        item of which the text holds at least ``percent``."""
        values, bounds = shingles(texts.lowered())
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled) or not self.partitions:
            return
        found = []
        for k in range(COORDINATES):
            least, width, ends = _hashed(values, k), 1, bounds[np.append(filled, len(bounds) - 1)]
            for p, partition in self.partitions.items():
                step = (1 << p) // width  # coarser blocks are made of the finer ones
                counts = -(-np.diff(ends) // step)
                coarse = np.concatenate([[0], np.cumsum(counts)])
                starts = np.arange(coarse[-1]) * step + np.repeat(ends[:-1] - coarse[:-1] * step, counts)
                least, ends, width = np.minimum.reduceat(least, starts), coarse, 1 << p
                window = least.copy()
                for near in (1, 2):
                    same = np.ones(len(least), bool)
                    same[np.concatenate([ends[1:] - j for j in range(1, near + 1)]).clip(0)] = False
                    inside = np.flatnonzero(same[: len(least) - near])
                    window[inside] = np.minimum(window[inside], least[inside + near])
                at, items = partition.agreeing(k, window)
                rows = filled[np.searchsorted(ends, at, "right") - 1]
                found.append(rows * len(self.ids) + items)
        last, present = -1, np.empty(0, np.uint64)
        for pair in np.unique(np.concatenate(found)):
            row, item = divmod(int(pair), len(self.ids))
            if row != last:
                last, present = row, np.unique(values[bounds[row] : bounds[row + 1]])
            wanted = self.sets[item]
            place = np.searchsorted(present, wanted).clip(0, len(present) - 1)
            shared = int((present[place] == wanted).sum())
            if 100 * shared >= percent * len(wanted):
                yield row, item, shared


def _indexes(benchmark: DataFrame, block_chars: int) -> Iterator[ItemIndex]:
    """The items in blocks of bounded size, however many there are."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.filter("item_id is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = part.orderBy("item_id", "text").collect()
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows])


def contained_items(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``doc_id, item_id, n_item_shingles, n_shared``: every test item of which a document holds at
    least ``percent`` of the distinct 5-word shingles (A-Z in lower case).

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  An item of fewer than
    five words only matches a text of exactly these words.  Null and empty texts match nothing,
    items without an id are not searched for, and repeated rows repeat their pairs.  Other columns
    are ignored.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, n_item_shingles long, n_shared long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, block_chars):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = sent.value
            for batch in batches:
                for texts in slices(batch["text"]):
                    rows = [(texts.first + r, int(index.ids[i]), len(index.sets[i]), n)
                            for r, i, n in index.matches(texts, percent)]
                    if rows:
                        row, *others = zip(*rows, strict=True)
                        columns = [batch["doc_id"].take(pa.array(row, pa.int64()))]
                        columns += [pa.array(c, pa.int64()) for c in others]
                        names = ["doc_id", "item_id", "n_item_shingles", "n_shared"]
                        yield pa.RecordBatch.from_arrays(columns, names=names)

        found = found.unionAll(narrow.mapInArrow(search, schema))
    return found


def without_contained_items(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no test item by ``contained_items``."""
    for index in _indexes(benchmark, block_chars):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for texts in slices(batch["text"]):
                    keep[[texts.first + row for row, _, _ in sent.value.matches(texts, percent)]] = False
                yield pc.filter(batch, pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document that holds a benchmark item, with the item."""
    return contained_items(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
