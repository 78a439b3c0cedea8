"""Shards of bounded size."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from txnwatch.llm.sharding import document_shards, with_shards, write_shards
from txnwatch.session import output_dir


@pytest.mark.parametrize("limit", [10**9, 5000, 300])
def test_shards_fit_and_only_large_buckets_split(spark, limit, scratch_dir):
    rows = [(i, 20 + i % 90, "a") for i in range(500)] + [(None, 30, "n")] * 40 + [(7, 25, "copy")] * 200 + [(999, 9000, "big"), (998, None, "x")]
    table = spark.createDataFrame([(*r, "?") for r in rows], "doc_id long, size long, depth string, shard_id string")
    got = with_shards(table, "doc_id", "size", limit)
    stored = got.toPandas()
    assert len(stored) == len(rows)
    sums = stored.assign(size=stored["size"].fillna(0)).groupby("shard_id").agg(
        size=("size", "sum"), n=("size", "size"), said=("shard_bytes", "first"), rows=("shard_rows", "first"))
    assert (sums["size"] == sums.said).all() and (sums.n == sums.rows).all()
    assert ((sums["size"] <= limit) | (sums.n == 1)).all()
    names = sorted(sums.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # a bucket and its sibling together were too large
        if name:
            parent = sums[sums.index.str.startswith(name[:-1])]
            assert parent["size"].sum() > limit
    if limit == 5000:
        write_shards(got, f"{scratch_dir}/shards")
        assert spark.read.parquet(f"{scratch_dir}/shards").count() == len(rows)
    assert with_shards(table.limit(0), "doc_id", "size", limit).count() == 0


@pytest.mark.parametrize("listed", [1 << 18, 1])
def test_rows_are_moved_to_learn_their_shard_only_if_the_list_is_long(spark, listed, monkeypatch):
    monkeypatch.setattr("txnwatch.llm.sharding.LISTED_SHARDS", listed)
    got = with_shards(spark.range(300).withColumn("size", F.lit(10)), "id", "size", 500)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert ("Exchange hashpartitioning" in plan) == (listed == 1)
    assert got.count() == 300 and got.select("shard_id").distinct().count() > 1


def test_rows_are_kept_compressed_until_they_are_written(spark):
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path).parent
    before = set(folder.rglob("*"))
    rows = spark.range(500).select("id", F.repeat(F.lit("word "), 2000).alias("text")).withColumn("size", F.length("text"))
    assert with_shards(rows, "id", "size", 10**6).count() == 500
    kept = [f.stat().st_size for f in set(folder.rglob("*")) - before if f.is_file()]
    assert 0 < sum(kept) < 500 * 10_000 / 4


def test_whole_documents_are_written_and_their_shards_read_back(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("txnwatch.llm.sharding.uuid.uuid4", lambda: type("Fixed", (), {"hex": scratch_dir.rsplit("/", 1)[1]}))
    texts = ["é" * (i % 7) + "x" * i for i in range(60)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = document_shards(spark, scratch_dir).collect()
    assert {r.doc_id: r.text_bytes for r in rows} == {i: None if t is None else len(t.encode()) for i, t in enumerate(texts)}
    assert {(r.shard_id, r.shard_bytes, r.shard_rows) for r in rows} == {("", sum(len((t or "").encode()) for t in texts), len(texts))}
    stored = spark.read.parquet(output_dir(spark, "document-shards", scratch_dir.rsplit("/", 1)[1]))
    assert sorted((r.doc_id, r.text, r.source) for r in stored.collect()) == [(i, t, "a") for i, t in enumerate(texts)]
