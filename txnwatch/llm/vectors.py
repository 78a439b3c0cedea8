"""Embedding vectors as whole numbers, and numbers gathered over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers per unit of an embedding's entries.
STEPS = 256
#: Tasks that combine the results of all others.
_COMBINERS = 16


def finite(vector: str) -> Column:
    """True for a vector without null, infinite or undefined entries; false for a null vector."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def in_steps(vector: str) -> Column:
    """Each entry as the whole number of steps below it."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The whole numbers of a batch's vectors, all of one length and without nulls, as rows."""
    flat = vectors.flatten().to_numpy()
    flat = flat if flat.dtype == np.int8 else flat.astype(np.int64)
    return flat.reshape(len(vectors), -1)


def combined(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str, how: str = "sum") -> np.ndarray:
    """The ``sum`` or ``max`` of ``part`` over all batches of ``rows``, as a flat array.

    ``part`` turns a batch into numbers of the type ``kind``, as many for every batch.  A task sends one
    row with its own result, and a few tasks combine these, so the driver gets ``_COMBINERS`` rows
    at most.  Without rows the array is empty.
    """
    both = {"sum": np.add, "max": np.maximum}[how]

    def one_row(numbers: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                if batch.num_rows:
                    more = numbers(batch).ravel()
                    found = more if found is None else both(found, more)
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array([found.tolist()])], names=["numbers"])

        return run

    def of_tasks(batch: pa.RecordBatch) -> np.ndarray:
        return both.reduce(batch["numbers"].flatten().to_numpy().reshape(batch.num_rows, -1))

    schema = f"numbers array<{kind}>"
    parts = rows.mapInArrow(one_row(part), schema).repartition(_COMBINERS).mapInArrow(one_row(of_tasks), schema)
    found = [np.array(row.numbers) for row in parts.collect()]
    return both.reduce(found) if found else np.empty(0, np.int64)
