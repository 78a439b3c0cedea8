"""Chunking cases, and the nearest-chunk search against a NumPy scan of the whole index."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from txnwatch.plans import jobs
from txnwatch.sources import corpus


def test_nearest_chunks_match_a_full_scan(spark, sf001):
    got = jobs.answer_guidance_queries(spark, sf001).toPandas()
    index = pd.read_parquet(f"{sf001}/chunk_vectors.parquet")
    queries = pd.read_parquet(f"{sf001}/guidance_queries.parquet")
    mat = np.vstack(index["embedding"].map(lambda v: np.asarray(v, dtype=np.float64)))
    ids = index["chunk_id"].to_numpy()
    expected = []
    for qid, vec in zip(queries["query_id"], queries["embedding"]):
        if vec is None:
            continue
        d = ((mat - np.asarray(vec, dtype=np.float64)) ** 2).sum(axis=1)
        for rank, i in enumerate(np.lexsort((ids, d))[:5], start=1):
            expected.append((int(qid), rank, ids[i], d[i]))
    got = got.sort_values(["query_id", "rank"])
    assert list(zip(got["query_id"], got["rank"], got["chunk_id"])) == [e[:3] for e in sorted(expected)]
    assert np.allclose(got["distance"].to_numpy(), [e[3] for e in sorted(expected)], rtol=1e-12, atol=1e-12)


def test_file_contents_are_dealt_out_to_many_tasks(spark):
    files = spark.range(400, numPartitions=1).selectExpr(
        "concat('/guidance/', id, if(id % 2 = 0, '.txt', '.pdf')) path", "1L length", "cast(string(id) as binary) content"
    )
    texts = corpus.corpus_texts(files, lambda content: [str(len(content))])
    sizes = [r["count"] for r in texts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 2 * corpus.FILES_PER_TASK
