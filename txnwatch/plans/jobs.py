"""Jobs over a data folder: each reads the stored tables under ``data_dir`` and returns the
result of one monitoring task as a DataFrame.

These are the entry points a scheduler calls.  Tables are read lazily and column-pruned, so
each job's plan starts at Parquet scans with only the columns it needs.  Jobs that store
tables write under :func:`txnwatch.session.output_dir`, in a folder named after the data
folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import (
    account_states, activity, blocks, cell_index, currencies, drift, evaluation, explain, features, fund_tracing, history, lookalikes, marts, modeling, networks, profiling, proximity, quality,
    retrieval, rules, screens, text_search, third_party_cycles, thresholds,
)
from ..functions.positions import with_position
from ..operators.staging import stage_transfers
from ..schema import RULE_NAMES, TRANSFER_COLUMNS, TRANSFER_SCHEMA
from ..session import configure, dataset_tag, output_dir, stored_compactly, stored_once
from ..sources import corpus, transfers as tsrc

#: Version of stored model artefacts; bump when training changes so old models are not reused.
MODEL_VERSION = "v1"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a data folder, read in a session set up for the jobs."""
    return configure(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed transfer history of a data folder."""
    return tsrc.read_transfers(configure(spark), f"{data_dir.rstrip('/')}/transfers.parquet")


def store(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return output_dir(spark, dataset_tag(data_dir), *parts)


# --- sources and staging -------------------------------------------------------------------


def staged_transfers(spark, data_dir):
    """Staged transfers: account keys, day, renamed columns, boolean label."""
    return stage_transfers(transfers(spark, data_dir))


def scan_transfers(spark, data_dir, columns=None):
    """All stored transfers as the ``transactions`` view, optionally projected."""
    return tsrc.scan_transfers(spark, f"{data_dir.rstrip('/')}/transfers.parquet", columns)


def convert_transfers_to_parquet(spark, data_dir):
    """Store typed transfers once as snappy Parquet; a rerun keeps the first copy."""
    return tsrc.convert_to_parquet(transfers(spark, data_dir), store(spark, data_dir, "transfers_parquet"))


def ingest_transfer_lines(spark, data_dir):
    """Parse the raw CSV delivery into typed rows, quarantine bad lines, store both."""
    lines = table(spark, data_dir, "transfer_lines")
    return tsrc.ingest_transfer_lines(
        lines, store(spark, data_dir, "ingested_transfers"), store(spark, data_dir, "ingest_quarantine")
    )


def normalized_delivery_columns(spark, data_dir):
    """The delivery's raw fields under snake-case names from its own header."""
    return tsrc.normalize_columns(tsrc.raw_fields(table(spark, data_dir, "transfer_lines")))


# --- detectors and screens -----------------------------------------------------------------


def fan_out_first(spark, data_dir):
    return rules.fan_out_first(transfers(spark, data_dir))


def fan_in_rolling(spark, data_dir):
    return rules.fan_in_rolling(transfers(spark, data_dir))


def cycle_legs(spark, data_dir):
    return rules.cycle_legs(transfers(spark, data_dir))


def cycle_via_third_account(spark, data_dir):
    """Money that returns to its sender through two other accounts within three days."""
    return third_party_cycles.cycle_via_third_account(transfers(spark, data_dir))


def velocity_spikes(spark, data_dir):
    return rules.velocity_spikes(transfers(spark, data_dir))


def fan_out_peak(spark, data_dir):
    return rules.fan_out_peak(transfers(spark, data_dir))


def rolling_rule_alerts(spark, data_dir):
    """The four rolling detectors stacked and ranked."""
    return rules.all_rules(transfers(spark, data_dir))


def screen_fan_out(spark, data_dir):
    return screens.screen_fan_out(transfers(spark, data_dir))


def screen_fan_in(spark, data_dir):
    return screens.screen_fan_in(transfers(spark, data_dir))


def screen_cycles(spark, data_dir):
    return screens.screen_cycles(transfers(spark, data_dir))


def screen_velocity(spark, data_dir):
    return screens.screen_velocity(transfers(spark, data_dir))


def screen_alerts(spark, data_dir):
    """The four whole-period screens stacked with hashed ids."""
    return screens.screen_all(transfers(spark, data_dir))


# --- features and marts --------------------------------------------------------------------


def account_universe(spark, data_dir):
    return features.account_universe(staged_transfers(spark, data_dir))


def sender_features(spark, data_dir):
    return features.sender_features(staged_transfers(spark, data_dir))


def receiver_features(spark, data_dir):
    return features.receiver_features(staged_transfers(spark, data_dir))


def laundering_involvement(spark, data_dir):
    return features.laundering_involvement(staged_transfers(spark, data_dir))


def account_features(spark, data_dir):
    return features.account_features(staged_transfers(spark, data_dir))


def features_as_of(spark, data_dir):
    """Each account's model inputs before each of its active days, to train without knowing the future."""
    return history.features_as_of(staged_transfers(spark, data_dir))


def merged_daily_features(spark, data_dir, first=_dt.date(2024, 3, 16), last=_dt.date(2024, 3, 22)):
    """Account activity from ``first`` to ``last``, merged from stored daily summaries.

    The history is summarised once, until its files change.  The delivery is summarised from its own rows
    into a folder of its own, which a second load replaces.
    """
    path = store(spark, data_dir, "daily_activity", transfers_version(spark, data_dir))
    good, _ = tsrc.parse_transfer_lines(table(spark, data_dir, "transfer_lines"))
    for part, rows in (("transfers", transfers(spark, data_dir)), ("delivery", good)):
        if part == "delivery" or not tsrc.is_stored(spark, f"{path}/part={part}"):
            daily = activity.daily_activity(stage_transfers(rows)).repartitionByRange("day", "account_id")
            daily.write.mode("overwrite").parquet(f"{path}/part={part}")
    return activity.activity_between(spark.read.parquet(path), first, last)


def mart_fan_out(spark, data_dir):
    return marts.mart_fan_out(account_features(spark, data_dir))


def mart_fan_in(spark, data_dir):
    return marts.mart_fan_in(account_features(spark, data_dir))


def mart_cycle(spark, data_dir):
    return marts.mart_cycle(staged_transfers(spark, data_dir))


def mart_velocity(spark, data_dir):
    return marts.mart_velocity(account_features(spark, data_dir))


def fct_alerts(spark, data_dir, generated_at=None):
    stg = staged_transfers(spark, data_dir)
    feat = stored_once(features.account_features(stg).select("account_id", *marts.RULE_FEATURES))
    return marts.fct_alerts(stg, feat, generated_at)


def dim_accounts(spark, data_dir):
    return marts.dim_accounts(account_features(spark, data_dir))


def build_alert_marts(spark, data_dir):
    """Store the account dimension and the alert fact table (replacing earlier builds), run
    the mart tests and store their report; return the stored fact table."""
    return _stored_marts(spark, data_dir, staged_transfers(spark, data_dir))


def _stored_marts(spark, data_dir, stg):
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    feat_path = store(spark, data_dir, "marts", "account_features")
    features.account_features(stg).write.mode("overwrite").parquet(feat_path)
    feat = spark.read.parquet(feat_path)
    dim_path, fct_path = store(spark, data_dir, "marts", "dim_accounts"), store(spark, data_dir, "marts", "fct_alerts")
    marts.dim_accounts(feat).write.mode("overwrite").parquet(dim_path)
    marts.fct_alerts(stg, feat, started).write.mode("overwrite").parquet(fct_path)
    dim, fct = spark.read.parquet(dim_path), spark.read.parquet(fct_path)
    report = mart_test_report(fct, dim)
    report.write.mode("overwrite").parquet(store(spark, data_dir, "marts", "test_report"))
    failed = [r["test"] for r in spark.read.parquet(store(spark, data_dir, "marts", "test_report")).collect() if r["failures"]]
    if failed:
        raise RuntimeError(f"mart tests failed: {failed}")
    return fct


def transfer_history(spark, data_dir):
    """The stored history: the transfers and the good rows of the new delivery, told apart by ``part``.

    Each part replaces its own folder, so a job that runs again, or that broke off, adds no row twice.
    The malformed lines of the delivery are stored in a quarantine.  The transfers are copied once, until
    their files change.
    """
    good, bad = tsrc.parse_transfer_lines(table(spark, data_dir, "transfer_lines"))
    bad.write.mode("overwrite").parquet(store(spark, data_dir, "delivery_quarantine"))
    path = store(spark, data_dir, "history", transfers_version(spark, data_dir))
    tsrc.convert_to_parquet(transfers(spark, data_dir), f"{path}/part=transfers")
    good.select(*TRANSFER_COLUMNS).write.mode("overwrite").parquet(f"{path}/part=delivery")
    return spark.read.schema(StructType([*TRANSFER_SCHEMA.fields, StructField("part", StringType())])).parquet(path)


def refresh_alerts_after_delivery(spark, data_dir):
    """Add the new delivery to the history, rebuild the marts from it and compare the alerts.

    One row per alert before or after: its metric and severity on both sides, and whether it is new,
    changed, cleared or unchanged.
    """
    history = transfer_history(spark, data_dir)
    sides = {}
    for side, fct in (
        ("old", fct_alerts(spark, data_dir)), ("new", _stored_marts(spark, data_dir, stage_transfers(history.drop("part")))),
    ):
        sides[side] = fct.select(
            "alert_key", "rule_name", "account_id", F.col("metric_value").alias(f"{side}_metric"),
            F.col("severity").alias(f"{side}_severity"), F.lit(True).alias(f"in_{side}"),
        )
    both = sides["old"].join(sides["new"], ["alert_key", "rule_name", "account_id"], "full")
    status = (
        F.when(F.col("in_old").isNull(), "new").when(F.col("in_new").isNull(), "cleared")
        .when(F.col("old_metric").eqNullSafe(F.col("new_metric")), "unchanged").otherwise("changed")
    )
    path = store(spark, data_dir, "marts", "alert_changes")
    both.select(
        "alert_key", "rule_name", "account_id", "old_metric", "new_metric", "old_severity", "new_severity", status.alias("status")
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mart_test_report(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Failure counts of the mart tests: unique alert keys, known rule names, alerts whose
    account is in the dimension, unique and present dimension ids."""
    parts = [
        ("unique_fct_alerts_alert_key", quality.check_unique(fct, "alert_key", "fct_alerts")),
        ("accepted_values_fct_alerts_rule_name", quality.check_accepted_values(fct, "rule_name", RULE_NAMES)),
        ("relationships_fct_alerts_account_id", quality.check_relationship(fct, "account_id", dim, "account_id")),
        ("unique_dim_accounts_account_id", quality.check_unique(dim, "account_id", "dim_accounts")),
        ("not_null_dim_accounts_account_id", dim.filter(F.col("account_id").isNull())),
    ]
    counted = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test"), "failures")
        counted = c if counted is None else counted.unionByName(c)
    return counted


def export_account_features(spark, data_dir):
    """Write the feature table, read the written copy back and report its shape."""
    path = store(spark, data_dir, "features", "account_features")
    account_features(spark, data_dir).write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    cols = back.columns
    return back.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.lit("account_id" in cols).alias("has_account_id"),
        F.lit("is_laundering_involved" in cols).alias("has_target"),
    )


def alerted_account_dossier(spark, data_dir):
    """One investigation row per alerted account: rules hit, strongest severity and key
    account facts from the dimension, most-flagged accounts first."""
    stg = staged_transfers(spark, data_dir)
    feat = stored_once(features.account_features(stg))
    fct = marts.fct_alerts(stg, feat)
    dim = marts.dim_accounts(feat)
    g = fct.groupBy("account_id").agg(
        F.array_join(F.array_sort(F.collect_set("rule_name")), ",").alias("rules"),
        F.countDistinct("rule_name").cast("int").alias("rule_count"),
        F.max("severity").alias("max_severity"),
    )
    return g.join(dim, "account_id", "left").select(
        "account_id", "rules", "rule_count", "max_severity", "is_laundering_account",
        "total_txn_sent", "total_amount_sent", "total_txn_received", "total_amount_received", "send_receive_ratio",
    ).orderBy(F.col("rule_count").desc(), F.col("max_severity").desc(), "account_id")


def account_history(spark, data_dir):
    """Every past state of each account's flags and alerts with its period, stored in place of the last load."""
    path = store(spark, data_dir, "account_history")
    account_states.account_history(staged_transfers(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monitor_precision_drift(spark, data_dir):
    """New alerts of each mart rule per day, and the share that hit a known launderer."""
    return account_states.monitor_precision_drift(transfers(spark, data_dir))


# --- data quality --------------------------------------------------------------------------


def validate_staged_transfers(spark, data_dir, fail_on_error: bool = False):
    """The eight staging tests; offending rows of failed checks are stored for inspection."""
    stg = staged_transfers(spark, data_dir)
    report = quality.validate_staged(stg)
    path = store(spark, data_dir, "quality", "staging_report")
    report.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    failing = [r["check_name"] for r in stored.filter(~F.col("passed")).collect()]
    rows = quality.staged_check_rows(stg)
    for name in failing:
        rows[name].write.mode("overwrite").parquet(store(spark, data_dir, "quality", "failing_rows", name))
    errors = [r["check_name"] for r in stored.filter(~F.col("passed") & (F.col("severity") == "error")).collect()]
    if fail_on_error and errors:
        raise RuntimeError(f"staging checks failed: {errors}")
    return stored


def check_not_null(spark, data_dir):
    stg = staged_transfers(spark, data_dir)
    quality.not_null_rows(stg, quality.STAGED_NOT_NULL).write.mode("overwrite").parquet(
        store(spark, data_dir, "quality", "not_null_rows")
    )
    return quality.check_not_null(stg)


def check_unique(spark, data_dir):
    stg = staged_transfers(spark, data_dir)
    feat = stored_once(features.account_features(stg))
    fct = marts.fct_alerts(stg, feat)
    return quality.check_unique(feat, "account_id", "account_features").unionByName(
        quality.check_unique(fct, "alert_key", "fct_alerts")
    )


def check_accepted_values(spark, data_dir):
    return quality.check_accepted_values(staged_transfers(spark, data_dir))


def repaired_currencies(spark, data_dir):
    """Store the transfers with misspelt currencies repaired, and report every misspelling."""
    tx = transfers(spark, data_dir)
    currencies.with_repaired_currencies(tx).write.mode("overwrite").parquet(store(spark, data_dir, "repaired_transfers"))
    return currencies.misspelt_currencies(tx)


def check_relationship(spark, data_dir):
    stg = staged_transfers(spark, data_dir)
    feat = features.account_features(stg)
    return quality.check_relationship(
        marts.fct_alerts(stg, feat), "account_id", marts.dim_accounts(feat), "account_id",
        keep=("alert_key", "rule_name", "account_id"),
    )


# --- profiles ------------------------------------------------------------------------------


def column_profile(spark, data_dir):
    return profiling.column_profile(transfers(spark, data_dir))


def time_coverage(spark, data_dir):
    return profiling.time_coverage(transfers(spark, data_dir))


def amount_summary(spark, data_dir):
    return profiling.amount_summary(transfers(spark, data_dir))


def label_rate_by(spark, data_dir, column="receiving_currency"):
    return profiling.label_rate_by(transfers(spark, data_dir), column)


def class_balance(spark, data_dir):
    return profiling.class_balance(transfers(spark, data_dir))


def daily_counts(spark, data_dir):
    return profiling.daily_counts(transfers(spark, data_dir))


def amount_histogram(spark, data_dir, bins=50, between=None):
    """Per-class histogram of positive paid amounts; ``bins=60, between=(8000, 11000)`` gives
    the fine view around the reporting threshold."""
    return profiling.amount_histogram(transfers(spark, data_dir), bins, between)


def threshold_bands(spark, data_dir):
    return profiling.threshold_bands(transfers(spark, data_dir))


def currency_corridors(spark, data_dir, min_count=10000, k=20):
    return profiling.currency_corridors(transfers(spark, data_dir), min_count, k)


def top_senders(spark, data_dir, k=100):
    return profiling.top_senders(transfers(spark, data_dir), k)


def approx_column_profile(spark, data_dir):
    return profiling.approx_column_profile(transfers(spark, data_dir))


def approx_amount_quantiles(spark, data_dir):
    return profiling.approx_amount_quantiles(transfers(spark, data_dir))


def laundering_networks(spark, data_dir):
    """The accounts of known laundering transfers, grouped into connected networks."""
    return networks.laundering_networks(transfers(spark, data_dir))


def dense_payment_blocks(spark, data_dir):
    """Groups of senders that largely pay the same group of receivers."""
    return blocks.dense_payment_blocks(transfers(spark, data_dir))


def risk_by_proximity(spark, data_dir):
    """Every account's closeness to known laundering accounts in the payment network."""
    return proximity.risk_by_proximity(staged_transfers(spark, data_dir))


def traced_funds(spark, data_dir):
    """Where the money of known laundering transfers went: who passed it on, and who still holds it."""
    return fund_tracing.traced_funds(staged_transfers(spark, data_dir))


# --- evaluation of rules -------------------------------------------------------------------


def laundering_sources(spark, data_dir):
    return evaluation.laundering_sources(transfers(spark, data_dir))


def alert_precision_recall(spark, data_dir):
    tx = transfers(spark, data_dir)
    return evaluation.alert_precision_recall(rules.fan_out_peak(tx), evaluation.laundering_sources(tx))


def alert_precision_at_k(spark, data_dir):
    tx = transfers(spark, data_dir)
    return evaluation.alert_precision_at_k(rules.fan_out_peak(tx), evaluation.laundering_sources(tx))


def alerts_by_rule(spark, data_dir):
    return evaluation.alerts_by_rule(screen_alerts(spark, data_dir))


def rule_evaluation_report(spark, data_dir):
    tx = transfers(spark, data_dir)
    return evaluation.rule_evaluation(screens.screen_all(tx), evaluation.laundering_sources(tx))


def rule_threshold_frontier(spark, data_dir):
    """The fan-out thresholds that no others beat in both precision and recall."""
    return thresholds.rule_threshold_frontier(transfers(spark, data_dir))


def multi_rule_accounts(spark, data_dir):
    tx = transfers(spark, data_dir)
    return evaluation.multi_rule_accounts(screens.screen_all(tx), evaluation.laundering_sources(tx))


VERSION_FLAGS = (
    "fan_out_first", "fan_out_peak", "screen_fan_out", "mart_fan_out",
    "fan_in_rolling", "screen_fan_in", "mart_fan_in",
    "cycle_legs", "screen_cycles", "mart_cycle",
    "velocity_spikes", "screen_velocity", "mart_velocity",
)


def rule_version_comparison(spark, data_dir):
    """Per account, which of the thirteen rule versions flag it and how many do."""
    tx = transfers(spark, data_dir)
    stg = stage_transfers(tx)
    # Features that no mart rule reads are neither derived nor stored.
    feat = stored_once(features.account_features(stg).select("account_id", *marts.RULE_FEATURES))
    # The first and the peak window are two summaries of the same hits.
    fan_out = stored_once(rules.fan_out_accounts(tx))
    flagged = {
        "fan_out_first": fan_out, "fan_out_peak": fan_out,
        "screen_fan_out": screens.screen_fan_out(tx), "mart_fan_out": marts.mart_fan_out(feat),
        "fan_in_rolling": rules.fan_in_rolling(tx), "screen_fan_in": screens.screen_fan_in(tx),
        "mart_fan_in": marts.mart_fan_in(feat),
        "cycle_legs": rules.cycle_legs(tx), "screen_cycles": screens.screen_cycles(tx), "mart_cycle": marts.mart_cycle(stg),
        "velocity_spikes": rules.velocity_spikes(tx), "screen_velocity": screens.screen_velocity(tx),
        "mart_velocity": marts.mart_velocity(feat),
    }
    stacked = None
    for name in VERSION_FLAGS:
        part = flagged[name].select("account_id", F.lit(name).alias("version"))
        stacked = part if stacked is None else stacked.union(part)
    per = stacked.groupBy("account_id").agg(F.collect_set("version").alias("v"))
    return per.select(
        "account_id",
        *[F.array_contains("v", name).alias(name) for name in VERSION_FLAGS],
        F.size("v").cast("int").alias("versions_flagging"),
    )


# --- scoring -------------------------------------------------------------------------------


def feature_matrix(spark, data_dir):
    return modeling.feature_matrix(account_features(spark, data_dir))


def lookalike_accounts(spark, data_dir):
    """For each known laundering account, the ten unlabelled accounts that behave most like it."""
    return lookalikes.lookalike_accounts(feature_matrix(spark, data_dir))


def monitor_input_drift(
    spark, data_dir,
    baseline=(_dt.date(2024, 3, 4), _dt.date(2024, 3, 10)), current=(_dt.date(2024, 3, 11), _dt.date(2024, 3, 17)),
):
    """How far the model inputs moved between two periods, each given by its first and last day."""
    return drift.input_drift(_period_matrix(spark, data_dir, *baseline), _period_matrix(spark, data_dir, *current))


def _period_matrix(spark, data_dir, first, last):
    """The feature matrix of the transfers from the day ``first`` to the day ``last``."""
    tx = transfers(spark, data_dir)
    start, end = (F.lit(str(day)).cast("timestamp_ntz") for day in (first, last + _dt.timedelta(days=1)))
    within = tx.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    return modeling.feature_matrix(features.account_features(stage_transfers(within)))


def impute_features(spark, data_dir):
    """Nulls per model input; the filled matrix is stored beside the report."""
    fm = feature_matrix(spark, data_dir)
    modeling.impute_features(fm).write.mode("overwrite").parquet(store(spark, data_dir, "model", "filled_matrix"))
    return modeling.null_counts(fm)


def stratified_split(spark, data_dir):
    return modeling.stratified_split(feature_matrix(spark, data_dir))


def class_weights(spark, data_dir):
    return modeling.class_weights(feature_matrix(spark, data_dir))


def transfers_version(spark, data_dir):
    """A name that changes with the names, sizes or times of the transfer files."""
    files = spark.read.format("binaryFile").load(f"{data_dir.rstrip('/')}/transfers.parquet")
    seen = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{seen[0]}-{seen[1] % (1 << 64):016x}"


def model_store(spark, data_dir, *parts):
    """Folder of the models trained on the transfers as they are now; once they change, it is another one."""
    return store(spark, data_dir, "model", f"{MODEL_VERSION}-{transfers_version(spark, data_dir)}", *parts)


def model_matrix(spark, data_dir):
    """The filled feature matrix with each account's ``split``, stored once for the present transfers.

    Training and every later scoring or attribution job read these stored files: boosting
    makes hundreds of passes over its input, and a short plan over files split by size is
    much cheaper per pass than re-deriving features from the transfers.
    """
    path = model_store(spark, data_dir, "matrix")
    if not tsrc.is_stored(spark, path):
        # The split counts, orders and joins the accounts, so their features are stored first.
        fm = stored_compactly(modeling.impute_features(feature_matrix(spark, data_dir)))
        split = modeling.stratified_split(fm)
        fm.join(split.select("account_id", "split"), "account_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _model_parts(spark, data_dir):
    """Stored filled matrix split into (train, test)."""
    parts = model_matrix(spark, data_dir)
    return parts.filter(F.col("split") == "train").drop("split"), parts.filter(F.col("split") == "test").drop("split")


def scorer_path(spark, data_dir):
    return model_store(spark, data_dir, "scorer")


def trained_scorer(spark, data_dir, retrain=False):
    """The scorer saved for the present transfers; trained first if there is none, or if ``retrain``."""
    path = scorer_path(spark, data_dir)
    if retrain or not tsrc.is_stored(spark, path + "/metadata"):
        train, _ = _model_parts(spark, data_dir)
        modeling.train_scorer(train, path)
    return PipelineModel.load(path)


def train_scorer(spark, data_dir):
    """Train the scorer; training accounts with their fitted probability."""
    train, _ = _model_parts(spark, data_dir)
    model = trained_scorer(spark, data_dir, retrain=True)
    return modeling.probabilities(model, train).select("account_id", F.col("label").cast("int"), "y_proba")


def score_accounts(spark, data_dir, retrain=False):
    """The investigation queue of the test accounts."""
    _, test = _model_parts(spark, data_dir)
    return modeling.score_accounts(trained_scorer(spark, data_dir, retrain), test)


def train_score_accounts(spark, data_dir):
    """Select inputs, split, train the weighted scorer and score the test accounts; the test
    scores are stored."""
    scored = score_accounts(spark, data_dir, retrain=True)
    path = model_store(spark, data_dir, "test_scores")
    scored.select("account_id", "y_true", "y_proba", "y_pred").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy(F.col("y_proba").desc(), "account_id")


def scorer_quality_report(spark, data_dir):
    """Eight metrics of the trained scorer on its test accounts, before and after calibration.

    Both scores are stored, and so is the trained score's lift over the fan-out rule, as CSV.
    """
    trained_path, calibrated_path = (model_store(spark, data_dir, n) for n in ("report_trained", "report_calibrated"))
    score_accounts(spark, data_dir).select("account_id", "y_true", "y_proba").write.mode("overwrite").parquet(trained_path)
    calibrate_scores(spark, data_dir, retrain=False).write.mode("overwrite").parquet(calibrated_path)
    trained = spark.read.parquet(trained_path)
    calibrated = spark.read.parquet(calibrated_path).select("account_id", "y_true", F.col("calibrated_proba").alias("y_proba"))
    save_precision_lift(spark, data_dir, trained)
    return evaluation.score_quality(trained, "trained").join(evaluation.score_quality(calibrated, "calibrated"), "metric")


def score_later_period(
    spark, data_dir,
    training=(_dt.date(2024, 3, 4), _dt.date(2024, 3, 17)), test=(_dt.date(2024, 3, 18), _dt.date(2024, 3, 21)),
):
    """Train the scorer on one period and queue the accounts of a later one, which it never saw.

    The model is saved under the transfers it was trained on.  The scores are stored, with a report of
    their average precision, ROC area and precision at k beside them.
    """
    matrices = {}
    for name, period in (("training", training), ("test", test)):
        path = model_store(spark, data_dir, f"{name}_{period[0]}_{period[1]}")
        if not tsrc.is_stored(spark, path):
            modeling.impute_features(_period_matrix(spark, data_dir, *period)).write.mode("overwrite").parquet(path)
        matrices[name] = spark.read.parquet(path)
    model_path = model_store(spark, data_dir, f"scorer_{training[0]}_{training[1]}")
    if not tsrc.is_stored(spark, model_path + "/metadata"):
        modeling.train_scorer(matrices["training"], model_path)
    scored = modeling.score_accounts(PipelineModel.load(model_path), matrices["test"])
    seen = matrices["training"].select("account_id", F.lit(True).alias("seen"))
    path = store(spark, data_dir, "results", "later_period")
    scored.join(seen, "account_id", "left").select(
        "account_id", "y_true", "y_proba", "y_pred", F.coalesce("seen", F.lit(False)).alias("seen_in_training"), "queue_rank"
    ).write.mode("overwrite").parquet(path)
    evaluation.score_quality(spark.read.parquet(path), "value").write.mode("overwrite").parquet(f"{path}_quality")
    return spark.read.parquet(path)


def save_precision_lift(spark, data_dir, scores, ks=evaluation.RULE_KS):
    """Store the lift of ``scores`` over the rolling fan-out rule as CSV with a header; return its folder."""
    tx = transfers(spark, data_dir)
    truth = evaluation.laundering_sources(tx)
    known = float(truth.count())
    rule = evaluation.alert_precision_at_k(rules.fan_out_peak(tx), truth, ks).select(
        "k", F.col("precision").alias("rule_precision"), (F.col("hits") / (known or 1.0)).alias("rule_recall")
    )
    model = evaluation.score_precision_at_k(scores, ks).select(
        "k", F.col("precision").alias("model_precision"), F.col("recall").alias("model_recall")
    )
    path = store(spark, data_dir, "results", "lift")
    evaluation.precision_lift(rule, model).coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def calibrated_model(spark, data_dir, retrain=False):
    """Paths of the second model and its calibration map for the present transfers; both are trained
    first if either is missing, or if ``retrain``."""
    paths = tuple(model_store(spark, data_dir, name) for name in ("calibration-scorer", "calibration-map"))
    if retrain or not all(tsrc.is_stored(spark, path + "/metadata") for path in paths):
        modeling.train_calibrated(_model_parts(spark, data_dir)[0], *paths)
    return paths


def calibrate_scores(spark, data_dir, retrain=True):
    """Train the second model and its calibration map, and score the test accounts with both."""
    _, test = _model_parts(spark, data_dir)
    scored = modeling.calibrated_scores(test, *calibrated_model(spark, data_dir, retrain))
    return scored.select("account_id", F.col("label").cast("int").alias("y_true"), "raw_proba", "calibrated_proba")


def calibrated_precision_at_k(spark, data_dir):
    """Whether calibration changes the head of the investigation queue of the test accounts."""
    return evaluation.calibrated_precision_at_k(calibrate_scores(spark, data_dir, retrain=False))


def score_delivery_accounts(spark, data_dir):
    """Queue the accounts of a new delivery by the saved calibrated model; the scores are stored.

    Their inputs come from the transfers and the delivery together.  Nothing is trained on the delivery.
    """
    model = calibrated_model(spark, data_dir)
    known = transfers(spark, data_dir)
    delivered = tsrc.parse_transfer_lines(table(spark, data_dir, "transfer_lines"))[0].select(*known.columns)
    sides = F.array_distinct(F.array("src_account_id", "dst_account_id"))
    touched = stage_transfers(delivered).select(F.explode(sides).alias("account_id")).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("delivered_count")
    )
    before = features.account_universe(stage_transfers(known)).select("account_id", F.lit(False).alias("is_new"))
    matrix = modeling.impute_features(modeling.feature_matrix(features.account_features(stage_transfers(known.union(delivered)))))
    scored = modeling.calibrated_scores(matrix.join(touched, "account_id"), *model).join(before, "account_id", "left")
    rows = scored.select(
        "account_id", "delivered_count", F.coalesce("is_new", F.lit(True)).alias("is_new"), "raw_proba", "calibrated_proba"
    )
    order = [F.col("calibrated_proba").desc(), F.col("raw_proba").desc(), F.col("account_id").asc()]
    path = store(spark, data_dir, "delivery_scores")
    queue = with_position(rows, order, name="queue_rank").withColumn("queue_rank", F.col("queue_rank").cast("int"))
    queue.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_alerted_accounts(spark, data_dir):
    """Every alert of the fact table with the scorer's probability for its account, best first."""
    scores = modeling.probabilities(trained_scorer(spark, data_dir), model_matrix(spark, data_dir)).select("account_id", "y_proba")
    alerts = fct_alerts(spark, data_dir).select(
        "alert_key", "rule_name", "account_id", "metric_value", "severity", "ground_truth_label"
    )
    order = [F.col("y_proba").desc(), F.col("severity").desc(), F.col("alert_key").asc()]
    queue = with_position(alerts.join(scores, "account_id", "left").select(*alerts.columns, "y_proba"), order, name="queue_rank")
    return queue.withColumn("queue_rank", F.col("queue_rank").cast("int"))


def shap_values(spark, data_dir):
    _, test = _model_parts(spark, data_dir)
    trained_scorer(spark, data_dir)
    return explain.shap_values(scorer_path(spark, data_dir), test)


def shap_importance(spark, data_dir):
    return explain.shap_importance(shap_values(spark, data_dir))


def shap_distribution(spark, data_dir):
    return explain.shap_distribution(stored_once(shap_values(spark, data_dir)))


def explain_top_account(spark, data_dir):
    """The top-scored test account's attributions; no other account's are computed."""
    _, test = _model_parts(spark, data_dir)
    scores = score_accounts(spark, data_dir)
    first = scores.filter("queue_rank = 1").select("account_id")
    return explain.explain_top_account(scores, explain.shap_values(scorer_path(spark, data_dir), test.join(first, "account_id")))


def save_model_results(spark, data_dir):
    """Store the split, the test scores, the attributions and the lift table for later sessions;
    return what was stored with its row count."""
    train, test = _model_parts(spark, data_dir)
    saved = {}
    split = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    saved["splits"] = (split, ["split"])
    saved["predictions"] = (score_accounts(spark, data_dir), [])
    saved["attributions"] = (shap_values(spark, data_dir), [])
    stacked = None
    for name, (df, by) in saved.items():
        path = store(spark, data_dir, "results", name)
        w = df.write.mode("overwrite")
        (w.partitionBy(*by) if by else w).parquet(path)
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("artefact"), F.lit(path).alias("path"), "rows"
        )
        stacked = c if stacked is None else stacked.unionByName(c)
    path = save_precision_lift(spark, data_dir, spark.read.parquet(store(spark, data_dir, "results", "predictions")))
    lift = spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
    return stacked.unionByName(lift.select(F.lit("lift").alias("artefact"), F.lit(path).alias("path"), "rows"))


# --- guidance retrieval --------------------------------------------------------------------


def load_guidance_corpus(spark, data_dir):
    return corpus.load_guidance_corpus(table(spark, data_dir, "guidance_files"))


def chunk_documents(spark, data_dir):
    """Chunks of the guidance text files."""
    texts = corpus.corpus_texts(table(spark, data_dir, "guidance_files"), None)
    return retrieval.chunk_documents(texts)


def build_vector_index(spark, data_dir):
    """Replace the stored index with the stored chunk vectors and report its size."""
    return retrieval.build_vector_index(table(spark, data_dir, "chunk_vectors"), store(spark, data_dir, "vector_index"))


def answer_guidance_queries(spark, data_dir):
    """The five nearest stored chunks to every analyst question."""
    return retrieval.retrieve(table(spark, data_dir, "chunk_vectors"), table(spark, data_dir, "guidance_queries"), 5)


def _chunk_cells(spark, data_dir):
    """The stored chunks as an index of cells, built anew from the current chunks."""
    path = store(spark, data_dir, "chunk_cells")
    cell_index.build_cell_index(table(spark, data_dir, "chunk_vectors"), path)
    return path


def nearest_chunks_indexed(spark, data_dir, n_results=5):
    """The nearest stored chunks to each analyst question, looked up in the nearest cells of the index."""
    return cell_index.search_cells(_chunk_cells(spark, data_dir), table(spark, data_dir, "guidance_queries"), n_results)


def chunk_search_quality(spark, data_dir):
    """How many of the true nearest chunks the cell index finds, and how much of it a question reads."""
    return cell_index.search_quality(_chunk_cells(spark, data_dir), table(spark, data_dir, "guidance_queries"))


def retrieve_guidance(spark, data_dir, n_results=5):
    hits = retrieval.retrieve(
        table(spark, data_dir, "chunk_vectors"), table(spark, data_dir, "guidance_queries"), n_results
    )
    return hits.select("query_id", "text", "source_doc", "distance")


def search_guidance_by_text(spark, data_dir, n_results=5):
    """The nearest guidance chunks to every question of the analysts' backlog, from its text alone."""
    hits = text_search.search_by_text(
        table(spark, data_dir, "chunk_vectors"), table(spark, data_dir, "encoder_terms"),
        table(spark, data_dir, "analyst_questions"), "question_text", n_results,
    )
    return hits.select("question_id", "rank", "chunk_id", "source_doc", "text", "distance")


#: How an alert of each rule is put in words; its metric follows.
ALERT_TEXTS = {
    "fan_out": "Account with many destinations",
    "fan_in": "Account with many sources",
    "cycle": "Account with many reciprocal partners",
    "velocity": "Account with rapid transactions per day",
}


def retrieve_for_alert(spark, data_dir, n_results=5):
    """The nearest guidance chunks to each mart alert, put in words by its rule and metric."""
    hits = _passages(spark, data_dir, fct_alerts(spark, data_dir), n_results)
    return hits.select("alert_key", "rank", "alert_text", "chunk_id", "source_doc", "text", "distance")


def _passages(spark, data_dir, alerts, n_results=5):
    words = F.create_map(*[F.lit(x) for pair in ALERT_TEXTS.items() for x in pair])
    asked = alerts.select(
        "alert_key", "account_id",
        F.concat(words[F.col("rule_name")], F.lit(": "), F.col("metric_value").cast("long")).alias("alert_text"),
    )
    return text_search.search_by_text(
        table(spark, data_dir, "chunk_vectors"), table(spark, data_dir, "encoder_terms"), asked, "alert_text", n_results
    )


def build_case_files(spark, data_dir):
    """Store one case file per alerted account: the rules it hit, its score with the main reasons, and
    the guidance passages that match its severest alert."""
    alerts_path = store(spark, data_dir, "cases", "alerts")
    fct_alerts(spark, data_dir).write.mode("overwrite").parquet(alerts_path)
    alerts = spark.read.parquet(alerts_path)
    # An account has at most one alert per rule.
    cases = alerts.groupBy("account_id").agg(
        F.array_join(F.array_sort(F.collect_set("rule_name")), ",").alias("rules"),
        F.min(F.struct((-F.col("severity")).alias("order"), "rule_name", "alert_key", "metric_value")).alias("severest"),
    )
    accounts = model_matrix(spark, data_dir).join(cases.select("account_id"), "account_id")
    scores = modeling.probabilities(trained_scorer(spark, data_dir), accounts).select("account_id", "y_proba")
    reasons = explain.main_reasons(explain.shap_values(scorer_path(spark, data_dir), accounts))
    found = _passages(spark, data_dir, cases.select("account_id", "severest.*"))
    passages = found.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct("rank", "chunk_id", "text"))).alias("found"))
    nothing = F.array().cast("array<string>")
    path = store(spark, data_dir, "cases", "files")
    cases.join(scores, "account_id", "left").join(reasons, "account_id", "left").join(passages, "account_id", "left").select(
        "account_id", "rules", "y_proba", "top_features", "contributions",
        F.coalesce("found.chunk_id", nothing).alias("chunk_ids"), F.coalesce("found.text", nothing).alias("passages"),
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
