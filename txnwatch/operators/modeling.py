"""Account scoring: input selection, imputation, stratified split, weighted boosted trees,
scoring and isotonic calibration, all with Spark ML.

The model ranks accounts for investigation.  Features cover the whole period and the split
is random over accounts, so measured quality is optimistic; that mirrors how the monitoring
team evaluated it and is stated here so nobody reads the figures as out-of-time results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.positions import with_position
from .features import FEATURE_COLUMNS

ID_COLUMN = "account_id"
TARGET_COLUMN = "is_laundering_involved"

#: What each column of the feature table is for; those not named here are model inputs.
ROLES = {
    ID_COLUMN: "id",
    TARGET_COLUMN: "target",
    "first_txn_sent_at": "context",
    "last_txn_sent_at": "context",
    "first_txn_received_at": "context",
    "last_txn_received_at": "context",
    "laundering_txn_count_sent": "label",
    "laundering_ratio_sent": "label",
    "laundering_txn_count_received": "label",
    "laundering_ratio_received": "label",
}
#: The 25 model inputs, in feature-table order.
INPUT_COLUMNS = tuple(c for c in FEATURE_COLUMNS if c not in ROLES)


def check_roles(columns: Sequence[str], inputs: Sequence[str] = INPUT_COLUMNS) -> None:
    """Compare a feature table with the roles: fail unless it has exactly the columns with a role and
    ``inputs``, and no input is made from the label."""
    roles = dict.fromkeys(inputs, "input") | ROLES
    found = {c: roles.get(c, "none") for c in columns}
    wrong = sorted({c for c, role in found.items() if role == "none"} | (roles.keys() - found.keys()))
    wrong += [c for c in inputs if roles[c] != "input" or "laundering" in c]
    if wrong:
        raise ValueError(f"columns missing, without a role, or made from the label but used as input: {wrong}")


def feature_matrix(feat: DataFrame, inputs: Sequence[str] = INPUT_COLUMNS) -> DataFrame:
    """``account_id``, ``label`` and the declared inputs, after the role and leakage check."""
    check_roles(feat.columns, inputs)
    return feat.select(ID_COLUMN, F.col(TARGET_COLUMN).cast("int").alias("label"), *inputs)


def null_counts(fm: DataFrame, inputs: Sequence[str] = INPUT_COLUMNS) -> DataFrame:
    """Accounts with a null per input column, in one pass."""
    one = fm.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in inputs])
    return one.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in inputs]))
    )


def impute_features(fm: DataFrame, inputs: Sequence[str] = INPUT_COLUMNS) -> DataFrame:
    """The matrix with every null input replaced by 0 and nothing else changed."""
    return fm.select(*[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) if c in inputs else F.col(c) for c, t in fm.dtypes])


def _allocate(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test accounts per class: ceil(test_size x total) in all, each class within one of its
    exact share (floors first, then the largest remainders)."""
    total = sum(counts.values())
    n_test = math.ceil(test_size * total)
    base = {c: math.floor(test_size * n) for c, n in counts.items()}
    left = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-(test_size * counts[c] - base[c]), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(fm: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "label") -> DataFrame:
    """``account_id, label, split``: a class-preserving random split that depends only on the
    seed and the account ids.  Accounts are ordered within their class by a seeded hash and
    the first ones of each class go to test."""
    counts = {int(r[label]): int(r["n"]) for r in fm.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    alloc = _allocate(counts, test_size)
    draw = F.md5(F.concat(F.lit(f"{seed}:"), F.col(ID_COLUMN)))
    ranked = with_position(
        fm.select(ID_COLUMN, label).withColumn("_draw", draw),
        [F.col("_draw").asc(), F.col(ID_COLUMN).asc()],
        name="_pos",
        groups=[label],
    )
    quota = F.element_at(F.create_map(*[x for c, k in alloc.items() for x in (F.lit(c), F.lit(k))]), F.col(label))
    return ranked.select(
        ID_COLUMN, F.col(label).cast("int").alias("label"),
        F.when(F.col("_pos") <= quota, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def _weighted(train: DataFrame, label: str = "label") -> DataFrame:
    """``train`` with ``weight``: negatives / positives for positives, 1 for the others."""
    row = train.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not row["p"]:
        raise ValueError("no positive accounts to weight")
    return train.withColumn("weight", F.when(F.col(label) == 1, F.lit(row["n"] / row["p"])).otherwise(F.lit(1.0)))


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """``account_id, label, weight``: positives weighted by negatives / positives, others 1."""
    return _weighted(train, label).select(ID_COLUMN, F.col(label).cast("int").alias("label"), "weight")


def scorer_pipeline(
    inputs: Sequence[str] = INPUT_COLUMNS, trees: int = 200, depth: int = 5, learning_rate: float = 0.1, seed: int = 42
) -> Pipeline:
    """Assembler plus a class-weighted boosted-tree classifier.

    A shallow tree is walked faster than the accounts' places in it are stored and read back, so these aren't kept.
    """
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=trees, maxDepth=depth,
        stepSize=learning_rate, seed=seed, checkpointInterval=10, cacheNodeIds=False,
    )
    return Pipeline(stages=[assembler, gbt])


def train_scorer(
    train: DataFrame,
    path: str | None = None,
    *,
    trees: int = 200,
    depth: int = 5,
    learning_rate: float = 0.1,
    seed: int = 42,
    inputs: Sequence[str] = INPUT_COLUMNS,
) -> PipelineModel:
    """Fit the weighted scorer on filled training accounts and save it to ``path``."""
    data = _weighted(train).withColumn("label", F.col("label").cast("double"))
    model = scorer_pipeline(inputs, trees, depth, learning_rate, seed).fit(data)
    if path:
        model.write().overwrite().save(path)
    return model


def probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``y_proba``, the model's probability of label 1."""
    return model.transform(df).withColumn("y_proba", vector_to_array("probability").getItem(1)).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def score_accounts(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Every test account's probability, class at 0.5 and place in the investigation queue
    (descending probability, ties by account)."""
    scored = probabilities(model, test).select(
        ID_COLUMN, F.col("label").cast("int").alias("y_true"), "y_proba"
    )
    scored = scored.withColumn("y_pred", (F.col("y_proba") >= 0.5).cast("int"))
    ranked = with_position(scored, [F.col("y_proba").desc(), F.col(ID_COLUMN).asc()], name="queue_rank")
    return ranked.withColumn("queue_rank", F.col("queue_rank").cast("int"))


def fit_isotonic(scores: DataFrame, score_col: str = "score", label_col: str = "y_true") -> IsotonicRegressionModel:
    """Least-squares non-decreasing map from score to label (pool adjacent violators).
    Accounts are first pooled per distinct score, with their count as the weight."""
    pooled = scores.groupBy(F.col(score_col).alias("s")).agg(
        F.avg(F.col(label_col).cast("double")).alias("y"), F.count(F.lit(1)).cast("double").alias("w")
    )
    iso = IsotonicRegression(featuresCol="s", labelCol="y", weightCol="w", predictionCol="calibrated", isotonic=True)
    return iso.fit(pooled)


def isotonic_map(scores: DataFrame, score_col: str = "score", label_col: str = "y_true") -> DataFrame:
    """One row per distinct score: accounts, positives and the fitted calibrated value."""
    model = fit_isotonic(scores, score_col, label_col)
    levels = scores.groupBy(F.col(score_col).alias("s")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col(label_col) == 1).cast("long").alias("positives")
    )
    out = model.transform(levels)
    return out.select(F.col("s").alias("score"), "accounts", "positives", F.col("calibrated").cast("double"))


def train_calibrated(
    train: DataFrame,
    model_path: str,
    map_path: str,
    *,
    holdout: float = 0.1,
    seed: int = 42,
    trees: int = 200,
    depth: int = 5,
    learning_rate: float = 0.1,
) -> None:
    """Fit a second weighted model on 90% of ``train`` and an isotonic map on the other 10%; save both."""
    parts = stratified_split(train.select(ID_COLUMN, "label"), test_size=holdout, seed=seed)
    fit_part = train.join(parts.filter(F.col("split") == "train").select(ID_COLUMN), ID_COLUMN)
    cal_part = train.join(parts.filter(F.col("split") == "test").select(ID_COLUMN), ID_COLUMN)
    model = train_scorer(fit_part, model_path, trees=trees, depth=depth, learning_rate=learning_rate, seed=seed)
    held = probabilities(model, cal_part).select(F.col("y_proba").alias("score"), F.col("label").alias("y_true"))
    fit_isotonic(held).write().overwrite().save(map_path)


def calibrated_scores(accounts: DataFrame, model_path: str, map_path: str) -> DataFrame:
    """``accounts`` with ``raw_proba`` of the saved model and ``calibrated_proba`` of the saved map."""
    raw = probabilities(PipelineModel.load(model_path), accounts).withColumnRenamed("y_proba", "s")
    mapped = IsotonicRegressionModel.load(map_path).transform(raw)
    limited = F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0))
    return mapped.withColumn("calibrated_proba", limited).withColumnRenamed("s", "raw_proba").drop("calibrated")
