"""Reading corpus tables, and small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of ``data_dir``; batches sent to Python stay small however long texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept_in_shared_folder(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so a lost executor costs no rerun."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no group is cut between two tables."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = table.num_rows - 1
        same = None
        for key in keys:
            equal = pc.equal(table[key], table[key][last])
            same = equal if same is None else pc.and_(same, equal)
        tail = pc.index(same, True).as_py()
        if tail == 0 and held and all(held[-1][k][held[-1].num_rows - 1] == table[k][0] for k in keys):
            held.append(table)
            continue
        if tail or held:
            yield pa.concat_tables([*held, table.slice(0, tail)])
        held = [table.slice(tail)]
    if held:
        yield pa.concat_tables(held)
