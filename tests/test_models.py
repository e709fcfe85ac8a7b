"""Fitted preprocessing, calibration, saved models and the files that jobs start from."""

import json
import math
import os
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayscope.functions.quantiles import column_medians, exact_quantiles
from delayscope.operators import models
from delayscope.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from delayscope.operators.models import ModelSettings
from delayscope.operators.preprocess import FeatureEncoder, impute_parameters
from delayscope.plans import lookups, modeling
from delayscope.plans.analytical import analytical_table, open_orders, stored_analytical
from delayscope.plans.retraining import quarterly_retraining
from delayscope.sources.tables import RAW_TABLES, read_all_raw, read_raw


@pytest.mark.parametrize("settings", [{}, {"small_rows": 0, "accuracy": 100}])
def test_column_medians_are_exact_with_and_without_brackets(spark, settings):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=4001).tolist(), rng.integers(0, 5, 4001).astype(float).tolist()
    rows = [(x, None if i % 7 == 0 else y, None) for i, (x, y) in enumerate(zip(a, b))] + [(math.nan, 1.0, None)]
    got = {r.measure: r for r in column_medians(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"], **settings).collect()}
    kept = [y for _, y, _ in rows if y is not None]
    assert got["a"].median == pytest.approx(np.median(a)) and got["a"].n == 4001
    assert got["b"].median == np.median(kept) and got["b"].variance == pytest.approx(np.var(kept))
    assert got["c"].median is None and got["c"].n == 0


def test_quantiles_of_one_group_with_most_rows(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("k"), F.col("id").cast("double").alias("v"))
    got = {r.k: r.m for r in exact_quantiles(rows, "v", [0.5], ["k"], ["m"], few_groups=True, small_group_rows=1).collect()}
    ids = np.arange(200_000)
    assert got == {"a": np.median(ids[ids % 10 != 0]), "b": np.median(ids[ids % 10 == 0])}


def test_imputed_statistics_and_encoding(spark):
    rows = spark.createDataFrame([(1.0, "x"), (2.0, "x"), (9.0, None), (None, "y")], "v double, c string")
    r = impute_parameters(rows, ["v"]).first()
    filled = [1.0, 2.0, 9.0, 2.0]
    assert (r.median, r.n_missing) == (2.0, 1)
    assert (r["mean"], r["std"]) == (pytest.approx(np.mean(filled)), pytest.approx(np.std(filled)))
    encoder = FeatureEncoder.fit(rows, ["v"], ["c"], min_count=2)
    new = spark.createDataFrame([(2.0, "x"), (2.0, "unseen"), (2.0, None)], rows.schema)
    assert [r.features[1:] for r in encoder.encode(new).collect()] == [[1.0, 0.0], [0.0, 1.0], [0.0, 1.0]]
    assert encoder.vectorize(new).first().features.toArray()[1:].tolist() == [1.0, 0.0]


def test_no_row_helps_to_calibrate_itself(spark):
    # Fold 1 is always late and fold 2 never: maps fitted on the other fold say the opposite.
    scores = spark.createDataFrame(
        [(f"{f}-{i}", int(f == 1), f, i / 10) for f in (1, 2) for i in range(5)], "order_id string, is_late int, fold int, score double"
    )
    _, calibrated = modeling.calibrate([None, None], scores, None)
    assert {(r.fold, r.calibrated) for r in calibrated.collect()} == {(1, 0.0), (2, 1.0)}


def test_rows_stored_in_one_part_are_learned_from_by_several_tasks(spark, monkeypatch):
    given = []

    class Learner:
        def fit(self, rows):
            given.append((rows.rdd.getNumPartitions(), rows.count()))

    monkeypatch.setattr(models, "_learner", lambda *_: Learner())
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    columns = [F.col("id").cast("double").alias(c) for c in NUMERIC_FEATURES] + [F.lit("x").alias(c) for c in CATEGORICAL_FEATURES]
    models.fit_model("logistic", spark.range(0, 350, 1, 1).select(F.col("id").alias("order_id"), (F.col("id") % 2).alias("is_late"), *columns))
    assert given == [(4, 350)]


def test_models_share_the_preprocessing_of_each_fold(spark, monkeypatch):
    class Enough(Exception):
        pass

    made, given = [], {"logistic": set(), "forest": set()}

    def fit(name, rows, settings, encoder):
        given[name].add(encoder)
        raise Enough

    monkeypatch.setattr(modeling, "fit_encoder", lambda *_: made.append(new := object()) or new)
    monkeypatch.setattr(modeling, "fit_model", fit)
    with pytest.raises(Enough):
        modeling.train_late_model(spark, spark.sql("SELECT 'train' AS split, 1 AS fold"), "", models=list(given))
    assert len(made) == 6 and given["logistic"] == given["forest"] == set(made)


def test_models_are_validated_side_by_side(spark, monkeypatch):
    class Enough(Exception):
        pass

    together = Barrier(3)

    def validate(*_, **__):
        together.wait(20)
        raise Enough

    monkeypatch.setattr(modeling, "fit_encoder", lambda *_: None)
    monkeypatch.setattr(modeling, "fit_model", lambda *_, **__: None)
    monkeypatch.setattr(modeling, "score_rows", lambda _, rows: rows)
    monkeypatch.setattr(modeling, "cross_validate", validate)
    with pytest.raises(Enough):
        modeling.train_late_model(spark, spark.sql("SELECT 'train' AS split, 1 AS fold"), "")


def test_parts_of_a_model_are_saved_side_by_side(spark, monkeypatch, tmp_path):
    class Map:
        def write(self):
            return self

        def save(self, path):
            saved.append(os.path.basename(os.path.dirname(path)))

    together, saved = Barrier(6), []
    monkeypatch.setattr(modeling, "_save_fitted", lambda *_: together.wait(20))
    modeling.CalibratedModel([(None, Map())] * 5, None, 0.5, 0.1).save(spark, str(tmp_path / "model"))
    assert sorted(saved) == [f"member_{i}" for i in range(5)]


@pytest.fixture
def slow_score(spark):
    """A score, and how many rows it was worked out for."""
    count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(x):
        count.add(1)
        return x / 100

    return score, count


def test_importance_scores_each_shuffled_row_once(spark, slow_score):
    score, count = slow_score

    class Model:
        def score(self, rows, out, raw_out):
            return rows.withColumn(out, score("a"))

    rows = spark.range(100).select(F.col("id").alias("order_id"), (F.col("id") >= 50).cast("int").alias("is_late"), F.col("id").cast("double").alias("a"), F.lit(1.0).alias("b"))
    got = modeling.permutation_importance(Model(), rows, ["a", "b"], repeats=2).collect()
    assert [r.feature for r in got] == ["a", "b"] and got[0].importance_mean > 0.2 and got[1].importance_mean == 0
    assert count.value == 100 * 2 * 2 + 100


def test_histograms_score_each_row_once(spark, monkeypatch, slow_score):
    score, count = slow_score
    scored = spark.range(100).select(score(F.col("id").cast("double")).alias("raw_score"), F.lit(0.5).alias("calibrated_score"))
    monkeypatch.setattr(modeling, "run_calibrated_late_model", lambda *_: scored)
    modeling.run_score_histograms(spark, "").collect()
    assert count.value == 100


@pytest.fixture(scope="module")
def saved(spark, sf001, tmp_path_factory):
    """A saved logistic model and published lookups."""
    out = tmp_path_factory.mktemp("saved")
    result = modeling.train_late_model(spark, modeling.stored_training_frame(spark, sf001), str(out / "run"), models=["logistic"])
    lookups.publish_lookups(spark, lookups.compute_lookups(stored_analytical(spark, sf001)), str(out / "lookups"))
    return result.model_path, str(out / "lookups")


HEADER = "seller_state,customer_state,promised_days,category,order_value,freight_value,weight_grams,item_count,seller_count,payment_type,installments,purchase_date,reference\n"


def test_an_uploaded_file_is_scored_with_saved_model_and_lookups(spark, saved, tmp_path, monkeypatch):
    monkeypatch.setattr(modeling, "trained", None)  # nothing may be trained
    # Made-up orders for the test: two valid rows and one with a broken number.
    good, bad = "SP,RJ,10,toys,100,10,500,1,1,boleto,1,2018-03-01,r1\n", "SP,RJ,abc,toys,100,10,500,1,1,boleto,1,2018-03-01,r2\n"
    (tmp_path / "upload.csv").write_text(HEADER + good + bad + good)
    out = str(tmp_path / "out")
    scored = modeling.score_request_file(spark, str(tmp_path / "upload.csv"), *saved, out)
    assert [r.line_no for r in scored.orderBy("line_no").collect()] == [2, 4]

    def written(name):
        return spark.read.csv(os.path.join(out, name), header=True).collect()

    assert [(r.line_no, r.error_field) for r in written("rejected")] == [("3", "promised_days")]
    assert [(r.submitted, r.scored, r.rejected, r.revenue_total) for r in written("summary")] == [("3", "2", "1", "200.0")]
    assert len(written("scored")) == 2 and sum(int(r.n) for r in written("tiers")) == 2

    (tmp_path / "broken.csv").write_text(HEADER + bad)
    with pytest.raises(ValueError, match="broken.csv"):
        modeling.score_request_file(spark, str(tmp_path / "broken.csv"), *saved, str(tmp_path / "out2"))


def test_the_stream_resumes_with_a_saved_model(spark, saved, sf001, tmp_path):
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet")
    source, out = f"{tmp_path}/score_requests.parquet", f"{tmp_path}/out"
    counts = []
    for part in requests.randomSplit([0.5, 0.5], seed=1):
        part.write.mode("append").parquet(source)
        scored = modeling.run_score_request_stream(spark, str(tmp_path), out, None, *saved)
        counts.append(scored.count())
    rejected = spark.read.parquet(f"{out}/rejected")
    assert 0 < counts[0] < counts[1] and counts[1] + rejected.count() == requests.count()
    assert scored.select("upload_id", "line_no").distinct().count() == counts[1]


def test_a_decisive_feature_ranks_first(spark, saved, sf001):
    test = modeling.stored_training_frame(spark, sf001).where("split = 'test'")
    model = modeling.CalibratedModel.load(spark, saved[0])
    ranked = modeling.permutation_importance(model, test, repeats=1).collect()
    assert ranked[0].feature == "estimated_delivery_days" and len(ranked) == 34


def test_promotion_passes_fails_and_skips(spark):
    good = spark.createDataFrame([(1, 0.9), (0, 0.1), (0, 0.2)], "is_late int, score double")
    poor = good.withColumn("score", 1 - F.col("score"))
    probes = spark.createDataFrame([("safe", 0.1), ("risky", 0.6)], "probe string, score double")

    def outcome(*args):
        return {r.check: r.status for r in modeling.promotion_check(*args).collect()}

    assert outcome(good, poor, probes) == {"probe_order": "pass", "auc_regression": "pass", "promote": "pass"}
    assert outcome(poor, good, probes)["promote"] == "fail"
    assert outcome(poor, None, probes) == {"probe_order": "pass", "auc_regression": "skipped", "promote": "pass"}


def test_csv_exports_give_the_same_analytical_table(spark, sf0001, tmp_path):
    for name in RAW_TABLES:
        keep = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        read_raw(spark, sf0001, name).write.options(**keep).csv(f"{tmp_path}/{name}.csv")
    from_csv, from_parquet = analytical_table(spark, str(tmp_path)), analytical_table(spark, sf0001)
    assert from_csv.dtypes == from_parquet.dtypes and from_csv.count() == from_parquet.count() > 0
    exact = [c for c, t in from_parquet.dtypes if t != "double"]
    assert from_csv.select(exact).exceptAll(from_parquet.select(exact)).isEmpty()


def test_open_orders_are_scored_by_what_is_known_at_purchase(spark, saved, sf001):
    tables = read_all_raw(spark, sf001)
    model = modeling.CalibratedModel.load(spark, saved[0])
    score = lambda t: {r.order_id: r for r in modeling.score_open_orders(model, open_orders(t)).collect()}
    found = score(tables)
    expected = tables["shop_orders"].where("order_status not in ('delivered', 'canceled', 'unavailable')").join(tables["order_items"], "order_id", "left_semi")
    assert found.keys() == {r.order_id for r in expected.select("order_id").distinct().collect()}
    assert all(0 <= r.late_probability <= 1 for r in found.values())
    some = sorted(found)[:5]
    times = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    later = tables["shop_orders"].where(F.col("order_id").isin(some)).withColumns({c: F.lit("2019-01-01").cast("timestamp_ntz") for c in times})
    assert score(tables | {"shop_orders": later.unionAll(later)}) == {k: found[k] for k in some}


def test_later_deliveries_have_no_part_in_a_quarters_model(spark, sf001):
    a = stored_analytical(spark, sf001)
    quick = ModelSettings(boosting_rounds=2)
    whole = {r.quarter: r for r in quarterly_retraining(a, 60, quick).collect()}
    first = min(whole)
    rows = a.where(F.col("order_purchase_timestamp") < F.lit(first).cast("timestamp_ntz") + F.expr("interval 3 months"))
    late = F.col("order_delivered_customer_date") >= F.lit(first).cast("timestamp_ntz")
    # Old orders that arrive later are turned around; only the quarter's own rows keep their label.
    old = F.col("order_purchase_timestamp") < F.lit(first).cast("timestamp_ntz")
    changed = rows.withColumn("is_late", F.when(late & old, 1 - F.col("is_late")).otherwise(F.col("is_late")))
    again = {r.quarter: r for r in quarterly_retraining(changed, 60, quick).collect()}
    assert again[first] == whole[first] and whole[first].roc_auc == whole[first].stale_roc_auc
    assert quarterly_retraining(a.where("false"), 60, quick).collect() == []
