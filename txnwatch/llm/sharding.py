"""Shards of bounded size by extendible hashing.

Every row has a string of hash bits.  The directory starts with one bucket; a bucket larger than
the limit is split on its next bit, and only such buckets are split.  A shard is named by the bits
it shares.  Sizes are sums that Spark combines before the shuffle, so a bucket's rows are never
gathered to split it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir, stored_compactly
from .tables import corpus_table, kept_in_shared_folder

#: Bytes of text a shard may hold.
SHARD_BYTES = 64 << 20
#: Bits that one pass over the oversized buckets resolves.
BITS_PER_PASS = 8
#: With up to this many shards, every task gets their whole list, and rows learn their shard where they are.
LISTED_SHARDS = 1 << 18


def _directory(sized: DataFrame, limit: int) -> DataFrame:
    """``shard_id, shard_bytes, shard_rows``: the leaves of the directory."""
    depth, leaves, open_rows = 0, None, sized.withColumn("start", F.lit(""))
    while True:
        bits = min(BITS_PER_PASS, 128 - depth)
        fine = open_rows.groupBy(F.substring("bits", 1, depth + bits).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")
        )
        fine = kept_in_shared_folder(fine)
        levels = None  # the size of every bucket at each depth of this pass, from its finest buckets
        for d in range(depth, depth + bits + 1):
            level = fine.groupBy(F.substring("prefix", 1, d).alias("shard_id")).agg(
                F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")
            )
            level = level.withColumn("depth", F.lit(d))
            levels = level if levels is None else levels.unionAll(level)
        levels = kept_in_shared_folder(levels)
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == 128)
        parents = levels.filter(~fits).select(F.col("shard_id").alias("parent"), (F.col("depth") + 1).alias("depth"))
        split = levels.withColumn("parent", F.expr("substring(shard_id, 1, depth - 1)")).join(parents, ["parent", "depth"])
        if depth == 0:
            split = split.select(*levels.columns).unionAll(levels.filter("depth = 0"))
        new = split.filter(fits).select("shard_id", "shard_bytes", "shard_rows")
        leaves = new if leaves is None else leaves.unionAll(new)
        depth += bits
        large = levels.filter(~fits & (F.col("depth") == depth)).select(F.col("shard_id").alias("start"))
        if large.isEmpty():
            return leaves
        open_rows = sized.withColumn("start", F.substring("bits", 1, depth)).join(large, "start", "left_semi")


def with_shards(rows: DataFrame, key: str, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with ``shard_id``, ``shard_bytes`` and ``shard_rows``.

    ``size`` is the column with a row's bytes; null counts as 0.  A shard holds at most ``limit``
    bytes, except that a single row larger than this has a shard of its own.  The first 64 bits
    come from the key.  Rows with equal or null keys are told apart by 64 more bits of their place
    in the input, so that a hot key is split as well.  An empty table gives an empty result.  Columns of
    ``rows`` that already have one of the three names are replaced.
    """
    rows = rows.drop("shard_id", "shard_bytes", "shard_rows")
    bits = [F.lpad(F.bin(h), 64, "0") for h in (F.xxhash64(F.col(key)), F.xxhash64(F.monotonically_increasing_id()))]
    placed = stored_compactly(  # whole rows, of which the directory only reads the bits and sizes
        rows.select(
            F.struct("*").alias("row"), F.concat(*bits).alias("bits"),
            F.coalesce(F.col(size), F.lit(0)).cast("long").alias("bytes"),
        )
    )
    leaves = kept_in_shared_folder(_directory(placed.select("bits", "bytes"), limit))
    depths = dict(leaves.groupBy(F.length("shard_id")).count().collect())  # 129 at most
    prefixes = F.array(*[F.substring("bits", 1, d) for d in sorted(depths) or [0]])
    leaves = leaves.hint("broadcast" if sum(depths.values()) <= LISTED_SHARDS else "merge")
    named = placed.withColumn("shard_id", F.explode(prefixes)).join(leaves, "shard_id")
    return named.select("row.*", "shard_id", "shard_bytes", "shard_rows")


def write_shards(rows: DataFrame, folder: str) -> None:
    """Store rows that have a ``shard_id``, one folder for each shard, called ``shard=s`` and its id."""
    named = rows.withColumn("shard", F.concat(F.lit("s"), F.col("shard_id")))
    named.repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents as shards into the output folder, and read back each one's shard with
    that shard's bytes and number of documents."""
    docs = corpus_table(spark, data_dir, "documents")
    folder = output_dir(spark, "document-shards", uuid.uuid4().hex)
    write_shards(with_shards(docs.withColumn("text_bytes", F.octet_length("text")), "doc_id", "text_bytes"), folder)
    return spark.read.parquet(folder).select("doc_id", "text_bytes", "shard_id", "shard_bytes", "shard_rows")
