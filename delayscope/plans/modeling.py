"""Model jobs: the frozen training set, preprocessing parameters, the three
classifiers, cross-validation, five-fold isotonic calibration, training with
model selection and cost threshold, saving and loading the calibrated model,
scoring requests with it, run history and the promotion gate.

Training reads a stored (checkpointed or frozen) feature table, never the lineage
of the build; only fitted statistics and small metric tables reach the driver.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delayscope.operators import evaluation as ev
from delayscope.operators import scoring
from delayscope.operators.boosting import BoostedModel
from delayscope.operators.calibration import apply_isotonic_map, fit_isotonic
from delayscope.operators.evaluation import model_metrics
from delayscope.operators.features import (
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    check_feature_contract,
    select_model_features,
)
from delayscope.operators.forest import ForestModel
from delayscope.operators.models import (
    MODEL_NAMES,
    FittedModel,
    ModelSettings,
    cross_validate,
    fit_encoder,
    fit_model,
    score_rows,
    side_by_side,
)
from delayscope.operators.preprocess import FeatureEncoder, balanced_weights, category_vocabulary, impute_parameters
from delayscope.operators.splits import split_and_folds, stratified_folds, stratified_split
from delayscope.plans.analytical import ANALYTICAL_TABLE_SQL, compose_sql, open_orders, stored_analytical
from delayscope.session import ensure_checkpointing, input_key, is_folder, path_exists, scratch_path, stored_table
from delayscope.sources.sinks import write_report
from delayscope.sources.tables import read_all_raw, read_request_csv, read_requests, table_path

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
COST_RATIO = 5


def append_run_history(spark: SparkSession, scored: DataFrame, run_id: str, path: str, threshold: float = 0.5) -> DataFrame:
    """Record one (run_id, model, metric, value) row per model and metric in the
    run-history table at `path`. Runs are partitions and the table only grows:
    a run is appended as its own partition, earlier runs are never rewritten,
    and recording a run id twice is refused. Returns this run's rows."""
    if path_exists(spark, os.path.join(path, f"run_id={run_id}")):
        raise ValueError(f"run {run_id!r} is already recorded in {path}")
    rows = model_metrics(scored, threshold).select(F.lit(run_id).alias("run_id"), "model", "metric", "value")
    rows.write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).where(F.col("run_id") == F.lit(run_id)).select("run_id", "model", "metric", "value")


# ---------------------------------------------------------------- training set


def training_frame(analytical: DataFrame, test: float = TEST_SHARE, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Key, the 34 checked features, the label, `split` and `fold`."""
    feats = select_model_features(analytical)
    return split_and_folds(feats, "order_id", "is_late", test, k, seed).select(
        "order_id", *MODEL_FEATURES, "is_late", "split", "fold"
    )


def freeze_dataset(spark: SparkSession, analytical: DataFrame, root: str, version: str) -> DataFrame:
    """Write the training set once under `root/version`, partitioned by split.
    Writing an existing version fails and leaves it unchanged."""
    check_feature_contract(analytical.columns)
    path = os.path.join(root, f"version={version}")
    frame = training_frame(analytical)
    frame.write.mode("errorifexists").partitionBy("split").parquet(path)
    return read_frozen(spark, root, version, frame.schema)


def read_frozen(spark: SparkSession, root: str, version: str, schema: StructType | None = None) -> DataFrame:
    """A frozen training set; one without rows can only be read with its schema."""
    path = os.path.join(root, f"version={version}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).select("order_id", *MODEL_FEATURES, "is_late", "split", "fold")


_FRAMES: dict[tuple, DataFrame] = {}


def stored_training_frame(spark: SparkSession, root: str) -> DataFrame:
    """The training set of `root`, frozen once for each state of its input."""
    key = input_key(spark, root)
    if key not in _FRAMES:
        _FRAMES[key] = run_freeze_training_dataset(spark, root)
    return _FRAMES[key]


# ------------------------------------------------------- calibrated ensemble


@dataclass
class CalibratedModel:
    """Five (model, isotonic map) pairs fitted on the stratified folds, whose
    calibrated outputs are averaged, plus the model refitted on all training
    rows (the raw score) and the decision metadata."""

    members: list[tuple[FittedModel, IsotonicRegressionModel]]
    raw: FittedModel
    threshold: float
    base_rate: float
    metadata: dict = field(default_factory=dict)

    def score(self, rows: DataFrame, out: str = "late_probability", raw_out: str | None = "raw_score") -> DataFrame:
        df = rows
        cal_cols = []
        for i, (fm, iso) in enumerate(self.members):
            df = fm.score(df, f"_s{i}")
            m = iso.copy()
            m.setFeaturesCol(f"_s{i}").setPredictionCol(f"_c{i}")
            df = m.transform(df).drop(f"_s{i}")
            cal_cols.append(F.col(f"_c{i}"))
        mean = cal_cols[0]
        for c in cal_cols[1:]:
            mean = mean + c
        df = df.withColumn(out, mean / F.lit(float(len(cal_cols)))).drop(*[f"_c{i}" for i in range(len(cal_cols))])
        if raw_out:
            df = self.raw.score(df, raw_out)
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        folders = [os.path.join(path, f"member_{i}") for i in range(len(self.members))]
        parts = [partial(_save_fitted, spark, fm, folder) for (fm, _), folder in zip(self.members, folders)]
        parts += [partial(iso.write().save, os.path.join(folder, "isotonic")) for (_, iso), folder in zip(self.members, folders)]
        side_by_side([*parts, partial(_save_fitted, spark, self.raw, os.path.join(path, "raw"))], 12)
        meta = dict(self.metadata, threshold=self.threshold, base_rate=self.base_rate, n_members=len(self.members))
        spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.json(
            os.path.join(path, "metadata")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CalibratedModel":
        meta = json.loads(spark.read.schema("metadata string").json(os.path.join(path, "metadata")).first()[0])
        folders = [os.path.join(path, f"member_{i}") for i in range(meta["n_members"])]
        parts = [partial(_load_fitted, spark, folder) for folder in [*folders, os.path.join(path, "raw")]]
        parts += [partial(IsotonicRegressionModel.load, os.path.join(folder, "isotonic")) for folder in folders]
        loaded = side_by_side(parts, 12)
        n = len(folders)
        return cls(list(zip(loaded[:n], loaded[n + 1 :])), loaded[n], meta["threshold"], meta["base_rate"], meta)


_MODEL_CLASSES = {
    "logistic": LogisticRegressionModel,
    "forest": ForestModel,
    "boosting": BoostedModel,
}


def _save_fitted(spark: SparkSession, fm: FittedModel, path: str) -> None:
    fm.encoder.save(spark, os.path.join(path, "encoder"))
    fm.model.save(os.path.join(path, "model"))
    spark.createDataFrame([(fm.name,)], "name string").coalesce(1).write.json(os.path.join(path, "name"))


def _load_fitted(spark: SparkSession, path: str) -> FittedModel:
    name = spark.read.schema("name string").json(os.path.join(path, "name")).first()[0]
    encoder = FeatureEncoder.load(spark, os.path.join(path, "encoder"))
    return FittedModel(name, encoder, _MODEL_CLASSES[name].load(os.path.join(path, "model")))


def calibrate(cv_models: list[FittedModel], out_of_fold: DataFrame, raw: FittedModel) -> tuple[CalibratedModel, DataFrame]:
    """Fit one unweighted isotonic map per fold on that fold's held-out scores. Returns
    the ensemble (threshold unset) and the out-of-fold scores, calibrated for each fold by
    a map fitted on the other folds only, so that no row helps to calibrate itself."""
    folds = range(1, len(cv_models) + 1)
    fits = [partial(fit_isotonic, out_of_fold.where(F.col("fold") == f)) for f in folds]
    fits += [partial(fit_isotonic, out_of_fold.where(F.col("fold") != f)) for f in folds]
    maps = side_by_side(fits)
    calibrated = [
        apply_isotonic_map(out_of_fold.where(F.col("fold") == f), others, "score", "calibrated")
        for f, others in zip(folds, maps[len(folds) :])
    ]
    columns = ["order_id", "is_late", "fold", "calibrated"]
    scores = reduce(DataFrame.unionByName, [c.select(*columns) for c in calibrated])
    return CalibratedModel(list(zip(cv_models, maps)), raw, 0.5, 0.0), scores


# ------------------------------------------------------------------ training


@dataclass
class TrainingResult:
    comparison: DataFrame
    cv_metrics: DataFrame
    test_scores: DataFrame
    winner: str
    model: CalibratedModel
    model_path: str
    # Calibrated scores of the training rows, each by models and maps fitted without it.
    fold_scores: DataFrame


_TRAINED: dict[tuple, TrainingResult] = {}


def train_late_model(
    spark: SparkSession,
    frame: DataFrame,
    out_dir: str,
    settings: ModelSettings | None = None,
    models: list[str] = MODEL_NAMES,
    run_id: str | None = None,
) -> TrainingResult:
    """Fit every model on the training split (preprocessing fitted on training
    rows only, refitted in every fold), cross-validate it, score the test split,
    pick the highest test ROC-AUC, calibrate the winner on its fold models, choose
    the cost threshold on out-of-fold calibrated scores, save the model with its
    metadata, write the comparison report and append the run history."""
    train = frame.where(F.col("split") == "train")
    test = frame.where(F.col("split") == "test")
    # All training rows, then those outside each fold. The models share the preprocessing fitted on each.
    parts = [train, *(train.where(F.col("fold") != f) for f in range(1, FOLDS + 1))]
    encoders = side_by_side([partial(fit_encoder, rows, settings) for rows in parts])
    # The forests' long tasks come last, so that the many short jobs of the others needn't wait for them.
    order = sorted(models, key="forest".__eq__)
    tasks = [partial(fit_model, name, rows, settings, encoder=e) for name in order for rows, e in zip(parts, encoders)]
    fitted = side_by_side(tasks, 2 * len(parts))
    by_model = {name: fitted[i * len(parts) :][: len(parts)] for i, name in enumerate(order)}
    fits = {name: by_model[name][0] for name in models}
    ensure_checkpointing(spark)

    def score_test(name: str) -> DataFrame:
        return score_rows(fits[name], test).withColumn("model", F.lit(name)).checkpoint()

    checks = [partial(cross_validate, name, train, FOLDS, models=by_model[name][1:]) for name in models]
    found = side_by_side([*checks, *(partial(score_test, name) for name in models)])
    cvs = dict(zip(models, found))
    cv_rows = reduce(DataFrame.unionByName, [cv.metrics for cv in cvs.values()])
    test_scored = reduce(DataFrame.unionByName, found[len(models) :])
    areas = ev.ranking_quality(test_scored).select(
        "model", F.col("roc_auc").alias("test_roc_auc"), F.col("average_precision").alias("test_average_precision")
    )
    cvm = cv_rows.where(F.col("fold") == 0).select(
        "model", F.col("roc_auc").alias("cv_roc_auc_mean"), F.col("roc_auc_std").alias("cv_roc_auc_std")
    )
    comp_rows = areas.join(cvm, "model").collect()
    winner = max(comp_rows, key=lambda r: (r["test_roc_auc"] if r["test_roc_auc"] is not None else -1.0, -models.index(r["model"])))["model"]
    comparison = spark.createDataFrame(
        [(r["model"], r["test_roc_auc"], r["test_average_precision"], r["cv_roc_auc_mean"], r["cv_roc_auc_std"], r["model"] == winner) for r in comp_rows],
        "model string, test_roc_auc double, test_average_precision double, cv_roc_auc_mean double, cv_roc_auc_std double, is_winner boolean",
    )

    cal, oof_cal = calibrate(cvs[winner].fold_models, cvs[winner].out_of_fold, fits[winner])
    oof_cal = oof_cal.checkpoint()
    best = ev.best_threshold(
        oof_cal.select(F.lit(winner).alias("model"), "is_late", F.col("calibrated").alias("score")), [COST_RATIO]
    ).first()
    base_rate = train.agg(F.avg(F.col("is_late").cast("double"))).first()[0]
    n_train, n_test = train.count(), test.count()
    cal.threshold = float(best["threshold"])
    cal.base_rate = float(base_rate)
    cal.metadata = {
        "winner": winner,
        "numeric_features": NUMERIC_FEATURES,
        "categorical_features": CATEGORICAL_FEATURES,
        "n_train": n_train,
        "n_test": n_test,
        "metrics": {r["model"]: {k: r[k] for k in ("test_roc_auc", "test_average_precision", "cv_roc_auc_mean", "cv_roc_auc_std")} for r in comp_rows},
        "top_features": top_features(fits[winner]),
        "cost_ratio": COST_RATIO,
    }
    model_path = os.path.join(out_dir, "model")
    cal.save(spark, model_path)
    write_report(comparison.orderBy(F.desc("test_roc_auc")), os.path.join(out_dir, "model_comparison"))
    append_run_history(spark, test_scored.select("model", "is_late", "score"), run_id or uuid.uuid4().hex, os.path.join(out_dir, "run_history"))
    return TrainingResult(comparison, cv_rows, test_scored, winner, cal, model_path, oof_cal)


def top_features(fm: FittedModel, k: int = 10) -> list[list]:
    """The model's largest feature importances (tree models) or absolute
    coefficients (logistic), by encoded slot name."""
    names = fm.encoder.slot_names()
    if hasattr(fm.model, "featureImportances"):
        vals = fm.model.featureImportances.toArray().tolist()
    else:
        vals = [abs(x) for x in fm.model.coefficients.toArray().tolist()]
    ranked = sorted(zip(names, vals), key=lambda t: -t[1])[:k]
    return [[n, round(float(v), 5)] for n, v in ranked]


def trained(spark: SparkSession, root: str, settings: ModelSettings | None = None) -> TrainingResult:
    """The training result for `root`, computed once per application."""
    key = input_key(spark, root)
    if key not in _TRAINED:
        _TRAINED[key] = train_late_model(
            spark, stored_training_frame(spark, root), scratch_path(spark, f"training_{uuid.uuid4().hex[:8]}"), settings
        )
    return _TRAINED[key]


# -------------------------------------------------------------- query jobs


def run_stratified_split(spark, root):
    a = stored_analytical(spark, root).select("order_id", "is_late")
    return stratified_split(a, "order_id", "is_late", TEST_SHARE, SEED).select("order_id", "is_late", "split")


def run_stratified_folds(spark, root):
    a = stored_analytical(spark, root).select("order_id", "is_late")
    train = stratified_split(a, "order_id", "is_late", TEST_SHARE, SEED).where(F.col("split") == "train")
    return stratified_folds(train, "order_id", "is_late", FOLDS, SEED).select("order_id", "is_late", "fold")


def run_impute_parameters(spark, root):
    return impute_parameters(stored_analytical(spark, root))


def run_category_vocabulary(spark, root):
    return category_vocabulary(stored_analytical(spark, root))


def run_encoded_feature_matrix(spark, root):
    a = stored_analytical(spark, root)
    enc = FeatureEncoder.fit(a)
    return enc.encode(a, "features").select("order_id", "is_late", "features")


def run_balanced_weights(spark, root):
    return balanced_weights(stored_analytical(spark, root).select("order_id", "is_late"))


def _fit_and_score(spark, root, name):
    frame = stored_training_frame(spark, root)
    fitted = fit_model(name, frame.where(F.col("split") == "train"))
    return score_rows(fitted, frame.where(F.col("split") == "test"))


def run_fit_logistic_model(spark, root):
    return _fit_and_score(spark, root, "logistic")


def run_fit_forest_model(spark, root):
    return _fit_and_score(spark, root, "forest")


def run_fit_boosting_model(spark, root):
    return _fit_and_score(spark, root, "boosting")


def run_cross_validate_models(spark, root):
    return trained(spark, root).cv_metrics


def run_train_late_model(spark, root):
    return trained(spark, root).comparison


def run_calibrated_late_model(spark, root):
    t = trained(spark, root)
    frame = stored_training_frame(spark, root)
    test = frame.where(F.col("split") == "test")
    model = CalibratedModel.load(spark, t.model_path)
    return model.score(test, "calibrated_score", "raw_score").select("order_id", "is_late", "raw_score", "calibrated_score")


def run_freeze_training_dataset(spark, root, version: str | None = None, out_dir: str | None = None):
    target = out_dir or scratch_path(spark, "frozen_training_sets")
    return freeze_dataset(spark, stored_analytical(spark, root), target, version or uuid.uuid4().hex[:12])


# ------------------------------------------------------------------ scoring


def scoring_inputs(
    spark: SparkSession, root: str, model_path: str | None = None, lookups_path: str | None = None
) -> tuple[CalibratedModel, dict[str, DataFrame]]:
    """The saved model and the published lookups at the given paths. What isn't given is
    trained or computed from the tables of `root`, once per application."""
    from delayscope.plans.lookups import read_lookups
    from delayscope.plans.scoring import scoring_lookups

    model = CalibratedModel.load(spark, model_path or trained(spark, root).model_path)
    return model, read_lookups(spark, lookups_path) if lookups_path else scoring_lookups(spark, root)


def score_requests(
    requests: DataFrame, model: CalibratedModel, lookups: dict[str, DataFrame], exact: str | None = None, explain: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Validate, derive features, score and classify a request table. Returns
    (scored rows with every input column plus the results, rejected rows). `exact` names
    a column for the probability before rounding; `explain` adds the levels and texts of
    the rule-based reasons.
    Input columns ride along through validation, features and the model, so
    the scored rows never need a join back to the request table."""
    inputs = requests.columns
    keys = ["upload_id", "line_no"]
    # Validation is stored once: scored and rejected rows both read that copy.
    ensure_checkpointing(requests.sparkSession)
    checked = scoring.validate_requests(requests, lookups["state_centroids"], keep=inputs, prefix="v_").checkpoint()
    ok = checked.where(F.col("valid"))
    carried = [c for c in inputs if c not in keys]
    as_typed = ok.select(
        *keys,
        *[F.col(f"v_{c}").alias(c) for c in scoring.TYPED_COLUMNS],
        *[F.col(f"`{c}`").alias(f"_in_{c}") for c in carried],
    )
    feats = scoring.request_features(
        as_typed,
        lookups["route_distances"],
        lookups["state_centroids"],
        lookups["feature_defaults"],
        carry=[f"_in_{c}" for c in carried],
    )
    out = model.score(feats, "late_probability", None)
    prob = F.col("late_probability")
    tier = scoring.tier_of(prob, model.threshold, model.base_rate)
    text = F.element_at(F.create_map(*[x for k, v in scoring.TIER_ACTION_TEXT.items() for x in (F.lit(k), F.lit(v))]), tier)
    reasons = scoring.reason_list(*map(F.col, ["estimated_delivery_days", "distance_km", "seller_state", "customer_state", "purchase_month"]))
    scored = out.select(
        *[F.col(c) if c in keys else F.col(f"_in_{c}").alias(c) for c in inputs],
        F.round("distance_km", 1).alias("distance_km"),
        F.round(prob, 4).alias("late_probability"),
        F.round(prob * 100.0, 1).alias("late_probability_pct"),
        tier.alias("risk_tier"),
        F.when(prob >= model.threshold, 1).otherwise(0).cast("int").alias("flagged"),
        F.round(prob / F.lit(model.base_rate), 2).alias("lift_vs_average"),
        text.alias("recommended_action"),
        *([prob.alias(exact)] if exact else []),
        *([reasons["level"].alias("reason_levels"), reasons["text"].alias("reason_texts")] if explain else []),
    )
    rejected = checked.where(~F.col("valid")).select(*keys, "error_field", *[F.col(f"`{c}`") for c in carried])
    return scored, rejected


def score_one_request(spark: SparkSession, request: dict, model: CalibratedModel, lookups: dict[str, DataFrame]) -> DataFrame:
    """The one-row case: a single request (the 12 fields as text) scored like a
    batch row, with its rule-based reasons and model features attached."""
    from delayscope.sources.tables import REQUEST_FIELDS

    fields = {f: (None if request.get(f) is None else str(request.get(f))) for f in REQUEST_FIELDS}
    row = spark.createDataFrame(
        [("single", 2, *[fields[f] for f in REQUEST_FIELDS])],
        "upload_id string, line_no int, " + ", ".join(f"{f} string" for f in REQUEST_FIELDS),
    )
    scored, rejected = score_requests(row, model, lookups)
    checked = scoring.validate_requests(row, lookups["state_centroids"]).checkpoint().where(F.col("valid"))
    resolved = scoring.resolve_distance(checked, lookups["route_distances"], lookups["state_centroids"])
    reasons = scoring.risk_reasons(resolved).groupBy("upload_id", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("position", "factor", "level"))).alias("reasons")
    )
    feats = scoring.request_features(checked, lookups["route_distances"], lookups["state_centroids"], lookups["feature_defaults"])
    feats = feats.select("upload_id", "line_no", F.struct(*[c for c in MODEL_FEATURES]).alias("features"))
    return scored.join(reasons, ["upload_id", "line_no"], "left").join(feats, ["upload_id", "line_no"], "left")


def run_predict_late_probability(spark, root, model_path: str | None = None, lookups_path: str | None = None):
    from delayscope.plans.scoring import valid_rows, validated

    model, lk = scoring_inputs(spark, root, model_path, lookups_path)
    v = valid_rows(validated(spark, root, lk))
    feats = scoring.request_features(v, lk["route_distances"], lk["state_centroids"], lk["feature_defaults"])
    return model.score(feats, "late_probability", None).select("upload_id", "line_no", "late_probability")


def write_scored_files(scored: DataFrame, path: str) -> None:
    """Write each uploaded file's scored records as headed CSV in a folder of its own
    (`upload_id=<name>`): all columns of the file, then the results."""
    columns = [c for c in scored.columns if c not in ("upload_id", "line_no", "file_columns")]
    layouts = [r.file_columns for r in scored.select("file_columns").distinct().collect()]
    given = {c.lower() for names in layouts for c in names}
    for names in layouts:
        own = {c.lower() for c in names}
        kept = [c for c in columns if c.lower() in own or c.lower() not in given]
        rows = scored.where(F.col("file_columns") == F.array(*map(F.lit, names))).select("upload_id", *kept)
        # A large upload is written by several tasks, a small one by one.
        write_report(rows.hint("rebalance", "upload_id"), path, mode="append", single_file=False, partition_by=["upload_id"])


def score_open_orders(model: CalibratedModel, orders: DataFrame) -> DataFrame:
    """Late probability, tier and flag of orders that have the analytical columns:
    (order_id, promised_by, order_value, distance_km, late_probability, risk_tier, flagged)."""
    facts = ["order_estimated_delivery_date", *MODEL_FEATURES]
    scored = model.score(orders.select("order_id", *facts), "late_probability", None)
    p = F.col("late_probability")
    return scored.select(
        "order_id",
        F.col("order_estimated_delivery_date").alias("promised_by"),
        F.col("total_price").alias("order_value"),
        "distance_km",
        "late_probability",
        scoring.tier_of(p, model.threshold, model.base_rate).alias("risk_tier"),
        F.when(p >= model.threshold, 1).otherwise(0).cast("int").alias("flagged"),
    )


def run_score_open_orders(spark, root, model_path: str | None = None):
    """Score every order still on its way with the saved model at `model_path`; without
    one, a model is trained on the delivered orders first."""
    model = CalibratedModel.load(spark, model_path or trained(spark, root).model_path)
    return score_open_orders(model, open_orders(read_all_raw(spark, root)))


def run_tune_state_thresholds(spark, root, min_orders: int = 200):
    """The cheapest threshold of each customer state against one for all; see
    `group_thresholds`. Training rows have their scores from the folds, test rows from
    the calibrated model."""
    t = trained(spark, root)
    test = stored_training_frame(spark, root).where(F.col("split") == "test")
    scored = CalibratedModel.load(spark, t.model_path).score(test, "calibrated", None)
    scores = t.fold_scores.select("order_id", "calibrated").unionByName(scored.select("order_id", "calibrated"))
    orders = stored_analytical(spark, root).select("order_id", "customer_state", "is_late").join(scores, "order_id")
    orders = stored_table(orders.withColumnRenamed("calibrated", "score"), "state-scores")
    return ev.group_thresholds(orders, "customer_state", COST_RATIO, min_orders)


def score_uploads(requests: DataFrame, model: CalibratedModel, lookups: dict[str, DataFrame], out_dir: str, explain: bool = False) -> DataFrame:
    """Score uploaded requests and return the scored rows. Writes headed CSV files under
    `out_dir`: `scored` (by upload if they came as files), `rejected` (with line number and
    failing field), `summary` (one row per upload), `tiers` (scored rows per upload and
    risk tier) and `failed` (the names of uploads without a valid row). If no upload has a
    valid row, an error names them."""
    scored, rejected = score_requests(requests, model, lookups, exact="_probability", explain=explain)
    scored = stored_table(scored, "scored")
    results = scored.drop("_probability")
    typed = scored.select(
        "upload_id", F.col("_probability").alias("late_probability"), scoring.strip_ws(F.col("order_value")).cast("double").alias("order_value")
    )
    summary = stored_table(scoring.batch_summary(requests, typed, model.threshold, model.base_rate), "summary")
    if "file_columns" in results.columns:
        write_scored_files(results, os.path.join(out_dir, "scored"))
    else:
        write_report(results, os.path.join(out_dir, "scored"), single_file=False)
    write_report(rejected.drop("file_columns"), os.path.join(out_dir, "rejected"), single_file=False)
    write_report(summary, os.path.join(out_dir, "summary"), single_file=False)
    write_report(scoring.tier_distribution(requests, results), os.path.join(out_dir, "tiers"), single_file=False)
    scoring.fail_empty_uploads(summary.select("upload_id", F.col("scored").alias("valid")), os.path.join(out_dir, "failed"))
    return results.drop("file_columns")


def run_score_request_batch(
    spark,
    root,
    upload_id: str | None = None,
    out_dir: str | None = None,
    model_path: str | None = None,
    lookups_path: str | None = None,
):
    """Score one upload of the stored request table, or all of them; see `score_uploads`."""
    req = read_requests(spark, root)
    if upload_id is not None:
        req = req.where(F.col("upload_id") == F.lit(upload_id))
    target = out_dir or scratch_path(spark, f"scored_{uuid.uuid4().hex[:8]}")
    return score_uploads(req, *scoring_inputs(spark, root, model_path, lookups_path), target)


def score_request_file(spark: SparkSession, path: str, model_path: str, lookups_path: str, out_dir: str) -> DataFrame:
    """Score uploaded CSV files (one, or a folder of them) with a saved model and published
    lookups, each row with its reasons; see `score_uploads`."""
    # The two paths are given, so no folder of raw tables is read.
    model, lookups = scoring_inputs(spark, "", model_path, lookups_path)
    return score_uploads(stored_table(read_request_csv(spark, path), "uploads"), model, lookups, out_dir, explain=True)


def explained_scores(scored: DataFrame) -> DataFrame:
    """The short form of scored upload records, by their place in the file."""
    return scored.select(
        "upload_id",
        F.col("line_no").alias("record"),
        F.col("notes") if "notes" in scored.columns else F.lit(None).cast("string").alias("notes"),
        "distance_km",
        "late_probability",
        "risk_tier",
        "reason_levels",
        "reason_texts",
    )


# ---------------------------------------------------------------- promotion


def promotion_check(candidate: DataFrame, live: DataFrame | None, probes: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Gate a candidate: the risky probe must outscore the safe probe, and the
    candidate's ROC-AUC (4 dp) may be at most `tolerance` below the live model's
    (skipped without a live model). `candidate`/`live` are scored rows
    (is_late, score); `probes` has (probe, score) for 'safe' and 'risky'."""
    spark = candidate.sparkSession
    pr = {r["probe"]: r["score"] for r in probes.collect()}
    cand_auc = ev.roc_auc(candidate.withColumn("model", F.lit("candidate"))).first()["roc_auc"]
    rows = [("probe_order", "pass" if pr["risky"] > pr["safe"] else "fail", float(pr["risky"]), float(pr["safe"]))]
    if live is None:
        rows.append(("auc_regression", "skipped", round(cand_auc, 4), None))
    else:
        live_auc = ev.roc_auc(live.withColumn("model", F.lit("live"))).first()["roc_auc"]
        c4, l4 = round(cand_auc, 4), round(live_auc, 4)
        rows.append(("auc_regression", "pass" if c4 >= l4 - tolerance else "fail", c4, l4))
    rows.append(("promote", "fail" if any(r[1] == "fail" for r in rows) else "pass", None, None))
    return spark.createDataFrame(rows, "check string, status string, candidate_value double, live_value double")


# DuckDB twins of the fitted preprocessing parameters over every analytical row.
IMPUTE_PARAMETERS_SQL = compose_sql(
    [("analytical", ANALYTICAL_TABLE_SQL)],
    "WITH long AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM analytical" for f in NUMERIC_FEATURES)
    + """), med AS (SELECT feature, quantile_cont(value, 0.5) AS median FROM long GROUP BY feature)
SELECT l.feature, m.median, avg(COALESCE(l.value, m.median)) AS mean, stddev_pop(COALESCE(l.value, m.median)) AS std,
  CASE WHEN stddev_pop(COALESCE(l.value, m.median)) = 0 THEN 1.0 ELSE stddev_pop(COALESCE(l.value, m.median)) END AS scale,
  CAST(count(*) FILTER (WHERE l.value IS NULL) AS BIGINT) AS n_missing
FROM long l JOIN med m ON l.feature = m.feature GROUP BY l.feature, m.median""",
)

CATEGORY_VOCABULARY_SQL = compose_sql(
    [("analytical", ANALYTICAL_TABLE_SQL)],
    "WITH long AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feature, COALESCE({f}, 'missing') AS level FROM analytical" for f in CATEGORICAL_FEATURES)
    + """), c AS (SELECT feature, level, CAST(count(*) AS BIGINT) AS n, count(*) < 30 AS is_rare FROM long GROUP BY 1, 2)
SELECT feature, level, n, is_rare,
  CAST(CASE WHEN NOT is_rare THEN row_number() OVER (PARTITION BY feature, is_rare ORDER BY level) - 1
       ELSE count(*) FILTER (WHERE NOT is_rare) OVER (PARTITION BY feature) END AS INTEGER) AS slot
FROM c""",
)

BALANCED_WEIGHTS_SQL = compose_sql(
    [("analytical", ANALYTICAL_TABLE_SQL)],
    """SELECT order_id, is_late, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY is_late)) AS weight FROM analytical""",
)


def request_source(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """The stored request table as a stream: folder and file name filter. A table of
    part files is a folder by itself; a single file is picked out of the tables' folder."""
    path = table_path(root, "score_requests")
    return (path, None) if is_folder(spark, path) else (root, os.path.basename(path))


def run_score_request_stream(
    spark,
    root,
    out_dir: str | None = None,
    source: str | None = None,
    model_path: str | None = None,
    lookups_path: str | None = None,
):
    """Score the request table as a stream of appended files with the model and
    lookups in force at start; returns every scored row once all input is processed."""
    from delayscope.streaming.requests import read_stream_output, run_until_caught_up, start_request_stream

    model, lookups = scoring_inputs(spark, root, model_path, lookups_path)
    # Lookups are fixed for the life of the stream: stored once at start.
    ensure_checkpointing(spark)
    lk = {k: v.checkpoint() for k, v in lookups.items()}
    target = out_dir or scratch_path(spark, f"request_stream_{uuid.uuid4().hex[:8]}")
    src, glob = (source, None) if source else request_source(spark, root)
    query = start_request_stream(
        spark, src, target, os.path.join(target, "_checkpoint"), lambda batch: score_requests(batch, model, lk), file_glob=glob
    )
    run_until_caught_up(query)
    return read_stream_output(spark, target, "scored")


# ------------------------------------------------------ permutation importance


def permutation_importance(
    model: CalibratedModel,
    rows: DataFrame,
    features: list[str] = MODEL_FEATURES,
    repeats: int = 5,
    seed: int = SEED,
    key: str = "order_id",
) -> DataFrame:
    """Mean and spread of the ROC-AUC drop when each raw input is shuffled across
    `rows`, on the calibrated model. Each repeat pairs every row with a donor row
    through two seeded hash orders (ranked in hash buckets, never in one task);
    all (feature, repeat) copies are scored in one pass."""
    from delayscope.operators.splits import class_ranks

    base = rows.select(key, "is_late", *features).withColumn("_g", F.lit(0))
    copies = None
    for r in range(repeats):
        a = class_ranks(base, key, "_g", seed, f"perm-a-{r}").select(key, "is_late", *features, F.col("_rank").alias("_r"))
        b = class_ranks(base, key, "_g", seed, f"perm-b-{r}").select(
            F.col("_rank").alias("_r"), *[F.col(f).alias(f"_donor_{f}") for f in features]
        )
        paired = a.join(b, "_r")
        variants = F.array(
            *[
                F.struct(
                    F.lit(f).alias("_feature"),
                    *[(F.col(f"_donor_{g}") if g == f else F.col(g)).alias(g) for g in features],
                )
                for f in features
            ]
        )
        c = paired.select(key, "is_late", F.lit(r).alias("_repeat"), F.explode(variants).alias("_v")).select(
            key, "is_late", "_repeat", "_v.*"
        )
        copies = c if copies is None else copies.unionByName(c)
    scored = model.score(copies, "score", None)
    scored = scored.select(F.concat_ws("#", "_feature", F.col("_repeat").cast("string")).alias("model"), "is_late", "score")
    # Areas read the scores more than once, and scoring takes far longer than reading them.
    auc = ev.roc_auc(stored_table(scored, "shuffled-scores"))
    base = model.score(rows, "score", None).select(F.lit("base").alias("model"), "is_late", "score")
    base_auc = ev.roc_auc(stored_table(base, "base-scores"))
    per = auc.select(F.split("model", "#")[0].alias("feature"), F.col("roc_auc").alias("_auc"))
    j = per.withColumn("_one", F.lit(1)).join(F.broadcast(base_auc.select(F.col("roc_auc").alias("_base")).withColumn("_one", F.lit(1))), "_one")
    imp = j.groupBy("feature").agg(
        F.avg(F.col("_base") - F.col("_auc")).alias("importance_mean"),
        F.stddev_pop(F.col("_base") - F.col("_auc")).alias("importance_std"),
    )
    # One row per feature (34): a small ordered window.
    w = Window.orderBy(F.desc("importance_mean"), F.asc("feature"))
    return imp.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "feature",
        F.round("importance_mean", 5).alias("importance_mean"),
        F.round("importance_std", 5).alias("importance_std"),
    )


def run_permutation_importance(spark, root):
    t = trained(spark, root)
    model = CalibratedModel.load(spark, t.model_path)
    test = stored_training_frame(spark, root).where(F.col("split") == "test")
    return permutation_importance(model, test)


def run_score_histograms(spark, root, bins: int = 40):
    """40-bin histograms of the raw and the calibrated test scores of the trained
    model, each over its own range: how calibration pulls the scores down
    towards the true late rate."""
    from delayscope.operators.explore import class_histogram

    # Ranges and bins each read the scores, which take far longer to work out.
    cal = stored_table(run_calibrated_late_model(spark, root), "test-scores")
    long = cal.select(F.lit("raw").alias("variant"), F.col("raw_score").alias("score")).unionByName(
        cal.select(F.lit("calibrated").alias("variant"), F.col("calibrated_score").alias("score"))
    )
    return class_histogram(long, "score", "variant", bins)
