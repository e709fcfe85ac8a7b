"""Late-delivery classifiers: class-weighted logistic regression,
random forest and gradient-boosted trees, fitted on encoded training rows, plus
cross-validation over the stratified folds.

Each fit re-fits the preprocessing on its own training rows (never on the rows
it scores). Encoded training rows are cached for the iterative learners and
released after the fit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators import evaluation as ev
from delayscope.operators.boosting import fit_boosting
from delayscope.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from delayscope.operators.forest import ForestModel, fit_forest
from delayscope.operators.preprocess import FeatureEncoder, balanced_weights
from delayscope.session import ensure_checkpointing

MODEL_NAMES = ["logistic", "forest", "boosting"]
SEED = 42
# The learners run one job per iteration or tree level: smaller tasks cost more to start than to run.
ROWS_PER_TASK = 25_000
# From so many tasks on, they grow up to this size instead.
MANY_TASKS, MOST_ROWS_PER_TASK = 64, 200_000


def side_by_side(tasks: Sequence[Callable], at_once: int = 6) -> list:
    """The results of independent tasks, started from a few driver threads so that their
    many short Spark jobs share the cluster."""
    in_thread = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(at_once) as pool:
        return [f.result() for f in [pool.submit(in_thread(task)) for task in tasks]]


@dataclass
class ModelSettings:
    """Learner settings: L2 logistic regression with C = 1 on the weighted loss;
    a 300-tree forest with at least 10 rows per leaf and sqrt(features) per
    split; boosting with at most 400 rounds at rate 0.08 on depth-5 trees
    (at most 32 leaves), stopping on a 10% hold-out."""

    logistic_c: float = 1.0
    logistic_max_iter: int = 2000
    forest_trees: int = 300
    forest_min_leaf: int = 10
    forest_max_depth: int = 30
    boosting_rounds: int = 400
    boosting_rate: float = 0.08
    boosting_depth: int = 5
    boosting_holdout: float = 0.1
    boosting_tol: float = 0.0
    rare_min_count: int = 30
    seed: int = SEED


def _learner(name: str, n_train: int, s: ModelSettings):
    if name == "logistic":
        # sklearn's C on a weighted loss equals Spark's regParam = 1 / (C * sum of weights),
        # and balanced weights sum to the row count.
        return LogisticRegression(
            featuresCol="features",
            labelCol="is_late",
            weightCol="weight",
            regParam=1.0 / (s.logistic_c * max(n_train, 1)),
            elasticNetParam=0.0,
            maxIter=s.logistic_max_iter,
            standardization=False,
            tol=1e-6,
        )
    raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")


@dataclass
class FittedModel:
    name: str
    encoder: FeatureEncoder
    model: object

    def score(self, rows: DataFrame, out: str = "score") -> DataFrame:
        """`rows` plus `out`, the predicted probability of lateness."""
        if isinstance(self.model, ForestModel):
            return rows.withColumn(out, self.model.late_probability(self.encoder.inputs()))
        enc = self.encoder.vectorize(rows, "features")
        scored = self.model.transform(enc)
        return scored.withColumn(out, vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction"
        )


def training_tasks(n: int) -> int:
    """How many tasks share `n` training rows."""
    return max(1, min(math.ceil(n / ROWS_PER_TASK), max(MANY_TASKS, math.ceil(n / MOST_ROWS_PER_TASK))))


def fit_encoder(train: DataFrame, settings: ModelSettings | None = None) -> FeatureEncoder:
    """The preprocessing of all models, fitted on `train`."""
    return FeatureEncoder.fit(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, (settings or ModelSettings()).rare_min_count)


def fit_model(
    name: str, train: DataFrame, settings: ModelSettings | None = None, key: str = "order_id", encoder: FeatureEncoder | None = None
) -> FittedModel:
    """Fit preprocessing (unless `encoder` was fitted on the same rows already) and the named
    learner on `train` (rows with the 34 features and `is_late`), with balanced class weights."""
    s = settings or ModelSettings()
    encoder = encoder or fit_encoder(train, s)
    n = train.count()
    tasks = training_tasks(n)
    # Encoded rows take far more room than stored ones: dealt out as they are stored, a task would hold too many.
    dealt = train.coalesce(1) if tasks == 1 else train.repartition(tasks, key)
    if name == "forest":
        forest = fit_forest(balanced_weights(dealt), encoder, s.forest_trees, s.forest_min_leaf, s.forest_max_depth, s.seed, key)
        return FittedModel(name, encoder, forest)
    if name == "boosting":
        # A fixed, seeded 10% of the training rows is the early-stopping hold-out.
        share = F.pmod(F.xxhash64(F.lit(f"{s.seed}:holdout"), F.col(key)), F.lit(1_000_000))
        boosted = fit_boosting(
            balanced_weights(dealt), encoder, share, s.boosting_holdout * 1_000_000, s.boosting_rounds, s.boosting_rate, s.boosting_depth, s.boosting_tol
        )
        return FittedModel(name, encoder, boosted)
    rows = balanced_weights(encoder.vectorize(dealt, "features")).select("features", "is_late", "weight").persist()
    try:
        return FittedModel(name, encoder, _learner(name, n, s).fit(rows))
    finally:
        rows.unpersist()


def score_rows(fitted: FittedModel, rows: DataFrame, key: str = "order_id") -> DataFrame:
    """(order_id, is_late, score) for `rows`."""
    return fitted.score(rows.select(key, "is_late", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)).select(key, "is_late", "score")


@dataclass
class CrossValidation:
    metrics: DataFrame
    out_of_fold: DataFrame
    fold_models: list[FittedModel]


def fit_folds(name: str, train: DataFrame, k: int = 5, settings: ModelSettings | None = None) -> list[Callable]:
    """One task per fold that fits the model on the other folds."""
    return [partial(fit_model, name, train.where(F.col("fold") != f), settings) for f in range(1, k + 1)]


def cross_validate(
    name: str, train: DataFrame, k: int = 5, settings: ModelSettings | None = None, models: list[FittedModel] | None = None
) -> CrossValidation:
    """Per fold f: fit on the other folds (unless `models` has the fold models already)
    and score fold f. Returns the per-fold metrics (fold 1..k plus fold 0 with the means
    and the population deviation of ROC-AUC) and the out-of-fold scores, both stored as
    checkpoints, and the fold models."""
    models = models or side_by_side(fit_folds(name, train, k, settings))
    oof = None
    for f, fitted in enumerate(models, start=1):
        s = score_rows(fitted, train.where(F.col("fold") == f)).withColumn("fold", F.lit(f))
        oof = s if oof is None else oof.unionByName(s)
    ensure_checkpointing(train.sparkSession)
    oof = oof.checkpoint()
    scored = oof.select(F.concat(F.lit(f"{name}#"), F.col("fold").cast("string")).alias("model"), "is_late", "score")
    per_fold = (
        ev.ranking_quality(scored)
        .join(ev.threshold_metrics(scored, 0.5).select("model", "f1", "recall"), "model")
        .select(
            F.lit(name).alias("model"),
            F.split(F.col("model"), "#")[1].cast("int").alias("fold"),
            "roc_auc",
            "average_precision",
            "f1",
            "recall",
            F.lit(None).cast("double").alias("roc_auc_std"),
        )
        .checkpoint()
    )
    summary = per_fold.groupBy("model").agg(
        F.lit(0).alias("fold"),
        F.avg("roc_auc").alias("roc_auc"),
        F.avg("average_precision").alias("average_precision"),
        F.avg("f1").alias("f1"),
        F.avg("recall").alias("recall"),
        F.stddev_pop("roc_auc").alias("roc_auc_std"),
    )
    return CrossValidation(per_fold.unionByName(summary), oof, models)
