"""From raw documents to token ids: filter, de-duplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with all their
columns.  ``run`` stores the result of every stage in the shared output folder and reads it back,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality_rules
from txnwatch.llm.tables import corpus_table, kept_in_shared_folder
from txnwatch.session import output_dir

#: Share of common shingles, in percent, from which two documents count as copies.
COPY_PERCENT = 80


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality_rules.passing_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row of smallest id of every near-duplicate group.

    Groups are made of rows, not ids: of a row delivered twice one stays, and a text of its own
    stays even if its id stands at a copy, too.  Rows without an id come last in their group.
    """
    rows = kept_in_shared_folder(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))
    groups = near_duplicates.near_duplicate_groups(
        rows.select(F.col("row").alias("doc_id"), F.col("document")["text"].alias("text")), COPY_PERCENT
    )
    others = groups.filter("not kept").select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select("row", F.col("document")["doc_id"].alias("doc_id"))
    members = others.unionAll(others.select("component_id", "component_id").distinct()).join(ids, "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min(order)["row"].alias("first"))
    copies = members.join(first, "component_id").filter("row != first").select("row")
    return rows.join(copies, "row", "left_anti").select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.without_contained_items(docs, corpus_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts, and count characters anew."""
    redacted = personal_data.with_redacted_text(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text; the ranks lie in the folder that TOKENIZER_DIR names."""
    return byte_bpe.with_token_ids(docs, byte_bpe.Vocabulary.read(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    folder = output_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
