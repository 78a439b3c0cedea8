"""Reading, storing and ingesting transfer tables.

* ``read_transfers`` / ``scan_transfers``: typed Parquet scan, optionally projected, exposed as
  the ``transactions`` view; filters and projections reach the Parquet reader.
* ``convert_to_parquet``: stores typed transfers once, as snappy Parquet, and leaves an
  existing copy alone.
* ``normalize_columns``: raw CSV headers to snake-case names.
* ``parse_transfer_lines`` / ``ingest_transfer_lines``: a raw CSV delivery held one line per
  row is split and typed with built-in expressions; malformed lines go to a quarantine.
* ``ingest_csv``: the same delivery read straight from CSV files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TRANSFER_COLUMNS, TRANSFER_SCHEMA

#: Header line of a raw transfer delivery; ``Account`` appears twice.
CSV_HEADER = (
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,"
    "Amount Paid,Payment Currency,Payment Format,Is Laundering"
)
#: Time format of delivered lines.
CSV_TIME_FORMAT = "yyyy/MM/dd HH:mm"


def read_transfers(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed scan of stored transfers, projected to ``columns`` when given."""
    df = spark.read.parquet(path)
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSFER_SCHEMA.fields if f.name in df.columns])
    if columns is not None:
        unknown = [c for c in columns if c not in df.columns]
        if unknown:
            raise ValueError(f"unknown transfer columns: {unknown}")
        df = df.select(*columns)
    return df


def scan_transfers(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, view: str = "transactions"
) -> DataFrame:
    """``read_transfers`` registered as the temporary view ``view``."""
    df = read_transfers(spark, path, columns)
    df.createOrReplaceTempView(view)
    return spark.table(view)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended; one that broke off doesn't count."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def convert_to_parquet(tx: DataFrame, path: str) -> DataFrame:
    """Write ``tx`` as snappy Parquet at ``path`` unless it is stored there already; return the stored copy."""
    spark = tx.sparkSession
    if not is_stored(spark, path):
        tx.select(*TRANSFER_COLUMNS).write.mode("overwrite").option("compression", "snappy").parquet(path)
    return spark.read.parquet(path)


def _snake(name: str) -> str:
    return re.sub(r"[ .]+", "_", name.strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case snake names; the first and second ``Account`` columns become
    ``account_from`` and ``account_to`` (a reader may have renamed the second one)."""
    names = []
    seen_account = 0
    for c in df.columns:
        base = _snake(c)
        if re.fullmatch(r"account\d*", base):
            names.append("account_from" if seen_account == 0 else "account_to")
            seen_account += 1
        else:
            names.append(base)
    return df.toDF(*names)


def raw_fields(lines: DataFrame) -> DataFrame:
    """The fields of raw delivery lines as strings under the header's own names.

    Header lines, with or without a carriage return, and empty lines are skipped.  A line that is
    short of fields has nulls for them, and fields beyond the last name are left out.
    """
    header = CSV_HEADER.split(",")
    line = F.regexp_replace("line", "\r$", "")
    fields = F.split("line", ",", -1)
    body = lines.select(line.alias("line")).filter((F.col("line") != CSV_HEADER) & (F.length("line") > 0))
    return body.select(*[F.get(fields, F.lit(i)) for i in range(len(header))]).toDF(*header)


_INT = r"^[+-]?\d+$"
_DEC = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_transfer_lines(lines: DataFrame, line_col: str = "line", number_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split raw delivery lines into typed transfers and a quarantine.

    A trailing carriage return is dropped; header and empty lines are skipped.  A line is good
    when it has exactly 11 fields, the time parses as ``yyyy/MM/dd HH:mm``, banks and label are
    integers (label 0 or 1) and both amounts are decimal numbers.  Text fields are kept as
    they are.  Returns ``(good, quarantine)``; the quarantine keeps the line number and line.
    """
    cleaned = lines.select(
        F.col(number_col).cast("long").alias("line_no"),
        F.regexp_replace(F.col(line_col), "\r$", "").alias("line"),
    ).filter((F.col("line") != F.lit(CSV_HEADER)) & (F.col("line") != F.lit("")))
    parts = cleaned.withColumn("f", F.split(F.col("line"), ",", -1))
    f = [F.col("f").getItem(i) for i in range(11)]
    ts = F.try_to_timestamp(f[0], F.lit(CSV_TIME_FORMAT)).cast("timestamp_ntz")
    exact_time = F.date_format(ts, CSV_TIME_FORMAT) == f[0]
    ok = (
        (F.size("f") == 11)
        & ts.isNotNull()
        & exact_time
        & f[1].rlike(_INT) & f[3].rlike(_INT) & f[10].rlike(_INT)
        & f[5].rlike(_DEC) & f[7].rlike(_DEC)
    )
    typed = parts.withColumn("_ok", F.coalesce(ok, F.lit(False))).select(
        "line_no", "line", "_ok",
        ts.alias("timestamp"),
        F.expr("try_cast(f[1] as int)").alias("from_bank"),
        f[2].alias("account_from"),
        F.expr("try_cast(f[3] as int)").alias("to_bank"),
        f[4].alias("account_to"),
        F.expr("try_cast(f[5] as double)").alias("amount_received"),
        f[6].alias("receiving_currency"),
        F.expr("try_cast(f[7] as double)").alias("amount_paid"),
        f[8].alias("payment_currency"),
        f[9].alias("payment_format"),
        F.expr("try_cast(f[10] as int)").alias("_label"),
    )
    valid = (
        F.col("_ok") & F.col("from_bank").isNotNull() & F.col("to_bank").isNotNull()
        & F.col("amount_received").isNotNull() & F.col("amount_paid").isNotNull()
        & F.col("_label").isin(0, 1)
    )
    marked = typed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = marked.filter("_valid").select(
        "line_no", *TRANSFER_COLUMNS[:-1], F.col("_label").cast("tinyint").alias("is_laundering")
    )
    bad = marked.filter(~F.col("_valid")).select("line_no", "line")
    return good, bad


def ingest_transfer_lines(lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Parse a delivery and store good rows at ``target`` and bad lines at ``quarantine`` as
    Parquet.  A complete target is left untouched, and one that broke off is written anew; returns the
    stored good rows."""
    spark = lines.sparkSession
    if not is_stored(spark, target):
        good, bad = parse_transfer_lines(lines)
        bad.write.mode("overwrite").parquet(quarantine)
        good.write.mode("overwrite").option("compression", "snappy").parquet(target)
    return spark.read.parquet(target)


def ingest_csv(spark: SparkSession, path: str, time_format: str = CSV_TIME_FORMAT) -> DataFrame:
    """Typed read of delivery CSV files with the 11-column header, by position; a malformed
    line fails the read."""
    return (
        spark.read.schema(TRANSFER_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", time_format)
        .option("enforceSchema", True)
        .csv(path)
    )
