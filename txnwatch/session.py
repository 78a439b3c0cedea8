"""Spark session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job assumes: zoneless times read as UTC, adaptive execution on.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Session setting naming the folder where jobs store their tables.
OUTPUT_DIR_KEY = "spark.txnwatch.outputDir"


def build_session(master: str | None = None, app_name: str = "txnwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that can change on a running session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``), or the one
    already set on the running context."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(path)
    return path


def stored_once(df: DataFrame) -> DataFrame:
    """The rows written once to the checkpoint folder and read from there by everything that follows, so
    they are neither derived again nor lost with an executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored_compactly(df: DataFrame) -> DataFrame:
    """As ``stored_once``, but in compressed Parquet files: for tables that are large rather than read often."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for stored tables: ``spark.txnwatch.outputDir``, else under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/txnwatch-output"
    return "/".join([root.rstrip("/"), *parts]) if parts else root


def dataset_tag(path: str) -> str:
    """A short, stable folder name for a dataset location, used to keep outputs apart."""
    import hashlib

    norm = os.path.normpath(path)
    base = os.path.basename(norm) or "data"
    return f"{base}-{hashlib.md5(norm.encode()).hexdigest()[:8]}"
