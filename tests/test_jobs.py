"""Invariants, round trips and model behaviour of the jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from delayscope.operators import dashboard
from delayscope.operators.features import FeatureContractError, select_model_features
from delayscope.operators.splits import stratified_folds, stratified_split
from delayscope.plans import lookups, modeling
from delayscope.plans.analytical import stored_analytical
from delayscope.sources.tables import read_request_csv

from .oracle import data_root


def _scratch():
    return tempfile.mkdtemp(prefix="delayscope-test-")


def test_stratified_split_is_exact_and_stable(spark):
    a = stored_analytical(spark, data_root("sf0.01")).select("order_id", "is_late")
    s1 = stratified_split(a, test=0.2, seed=42)
    counts = {(r["is_late"], r["split"]): r["count"] for r in s1.groupBy("is_late", "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert abs(counts.get((label, "test"), 0) - 0.2 * n) <= 1
    total = sum(counts.values())
    assert abs(counts[(0, "test")] + counts[(1, "test")] - 0.2 * total) <= 1
    again = stratified_split(a.repartition(7), test=0.2, seed=42)
    assert s1.exceptAll(again).count() == 0
    other = stratified_split(a, test=0.2, seed=7)
    assert s1.join(other, ["order_id", "is_late", "split"]).count() < total


def test_folds_balanced_within_class(spark):
    a = stored_analytical(spark, data_root("sf0.01")).select("order_id", "is_late")
    f = stratified_folds(a, k=5, seed=42)
    for label in (0, 1):
        sizes = [r["count"] for r in f.where(F.col("is_late") == label).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_feature_contract_refuses_leakage(spark):
    a = stored_analytical(spark, data_root("sf0.001"))
    with pytest.raises(FeatureContractError):
        select_model_features(a, ["days_late"])
    with pytest.raises(FeatureContractError):
        select_model_features(a, ["no_such_column"])


def test_freeze_is_write_once(spark):
    root = _scratch()
    a = stored_analytical(spark, data_root("sf0.001"))
    first = modeling.freeze_dataset(spark, a, root, "v1")
    assert first.count() == a.count()
    with pytest.raises(Exception):
        modeling.freeze_dataset(spark, a, root, "v1")
    assert modeling.read_frozen(spark, root, "v1").exceptAll(first).count() == 0


def test_run_history_appends(spark):
    path = os.path.join(_scratch(), "history")
    s = spark.createDataFrame([("m", 1, 0.9), ("m", 0, 0.1)], "model string, is_late int, score double")
    modeling.append_run_history(spark, s, "r1", path)
    modeling.append_run_history(spark, s, "r2", path)
    runs = {r["run_id"] for r in spark.read.parquet(path).select("run_id").distinct().collect()}
    assert runs == {"r1", "r2"}


def test_published_lookups_round_trip(spark):
    root = data_root("sf0.001")
    tables = lookups.compute_lookups(stored_analytical(spark, root))
    out = _scratch()
    manifest = {r["lookup"]: r["n_rows"] for r in lookups.publish_lookups(spark, tables, out).collect()}
    back = lookups.read_lookups(spark, out)
    for name, df in tables.items():
        assert back[name].count() == manifest[name]
        assert back[name].exceptAll(df.select(*back[name].columns)).count() == 0


def test_filter_falls_back_when_nothing_matches(spark):
    mart = lookups.mart_from(spark, data_root("sf0.001"))
    none = dashboard.filter_mart(mart, dashboard.MartFilter(states=["no-such-state"]))
    assert none.count() == mart.count() and none.first()["fell_back"] is True
    some = dashboard.filter_mart(mart, dashboard.MartFilter(month_from="2018-01", month_to="2018-03"))
    months = {r[0] for r in some.select(F.date_format("purchase_month", "yyyy-MM")).distinct().collect()}
    assert months <= {"2018-01", "2018-02", "2018-03"} and some.first()["fell_back"] is False


def test_request_csv_reader(spark):
    d = _scratch()
    # Made-up upload for the test: a byte-order mark, padded headers and an extra column.
    text = (
        "﻿ seller_state ,customer_state,promised_days,category,order_value,freight_value,weight_grams,"
        "item_count,seller_count,payment_type,installments,purchase_date,notes\n"
        "SP,RJ,10,toys,100,10,500,1,1,boleto,1,2019-03-01,first\n"
        "SP,RJ,abc,toys,100,10,500,1,1,boleto,1,2019-03-01,\"second, quoted\"\n"
    )
    with open(os.path.join(d, "upload.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_request_csv(spark, os.path.join(d, "upload.csv"), "u1")
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == [2, 3]
    assert rows[0]["seller_state"] == "SP" and rows[1]["notes"] == "second, quoted"


def test_training_saves_a_model_that_scores_the_same_after_loading(spark):
    root = data_root("sf0.01")
    frame = modeling.stored_training_frame(spark, root)
    out = _scratch()
    result = modeling.train_late_model(spark, frame, out, models=["logistic"])
    comp = result.comparison.first()
    assert comp["is_winner"] and comp["test_roc_auc"] >= 0.6
    test = frame.where(F.col("split") == "test")
    before = result.model.score(test).select("order_id", "late_probability")
    loaded = modeling.CalibratedModel.load(spark, result.model_path)
    after = loaded.score(test).select("order_id", F.col("late_probability").alias("p2"))
    diff = before.join(after, "order_id").select(F.max(F.abs(F.col("late_probability") - F.col("p2")))).first()[0]
    assert diff < 1e-12
    probs = [r[0] for r in before.select("late_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    # One row scores the same alone as in the batch.
    one = test.limit(1)
    alone = loaded.score(one).select("order_id", "late_probability").first()
    in_batch = before.where(F.col("order_id") == alone["order_id"]).first()["late_probability"]
    assert alone["late_probability"] == pytest.approx(in_batch, abs=1e-12)


def test_single_request_and_probe_order(spark):
    from delayscope.plans.scoring import scoring_lookups

    root = data_root("sf0.01")
    frame = modeling.stored_training_frame(spark, root)
    result = modeling.train_late_model(spark, frame, _scratch(), models=["logistic"])
    lk = scoring_lookups(spark, root)
    # Made-up requests for the test: a safe and a risky order.
    safe = {"seller_state": "SP", "customer_state": "SP", "promised_days": "30", "category": "toys", "order_value": "100",
            "freight_value": "10", "weight_grams": "500", "item_count": "1", "seller_count": "1", "payment_type": "boleto",
            "installments": "1", "purchase_date": "2018-06-12"}
    risky = dict(safe, customer_state="RJ", promised_days="7", purchase_date="2018-11-20", category="no-such-category")
    s = modeling.score_one_request(spark, safe, result.model, lk).first()
    r = modeling.score_one_request(spark, risky, result.model, lk).first()
    assert r["late_probability"] > s["late_probability"]
    assert [x["factor"] for x in r["reasons"]] == ["promise", "distance", "route", "season"]
    assert s["features"]["estimated_delivery_days"] == 30.0
    scored, rejected = modeling.score_requests(
        spark.read.parquet(os.path.join(root, "score_requests.parquet")), result.model, lk
    )
    total = spark.read.parquet(os.path.join(root, "score_requests.parquet")).count()
    assert scored.count() + rejected.count() == total


def test_approx_centres_within_rank_bounds(spark):
    import math

    import numpy as np
    import pandas as pd

    from delayscope.operators.geo import approx_postcode_centroids
    from delayscope.sources.tables import read_raw

    root = data_root("sf0.01")
    got = approx_postcode_centroids(read_raw(spark, root, "geolocation")).toPandas().set_index("zip_code_prefix")
    geo = pd.read_parquet(os.path.join(root, "geolocation.parquet"))
    inside = geo.dropna(subset=["geolocation_lat", "geolocation_lng"])
    inside = inside[inside.geolocation_lat.between(-33.75, 5.28) & inside.geolocation_lng.between(-73.99, -34.79)]
    for prefix, g in inside.groupby("geolocation_zip_code_prefix"):
        n = len(g)
        assert got.loc[prefix, "n_readings"] == n
        for col, out in (("geolocation_lat", "lat"), ("geolocation_lng", "lng")):
            vals = np.sort(g[col].to_numpy())
            v = got.loc[prefix, out]
            if n <= 2:
                assert v in set(vals) or math.isclose(v, vals.mean())
                continue
            lo = vals[max(1, math.floor(0.49 * n)) - 1]
            hi = vals[min(n, math.ceil(0.51 * n) + 1) - 1]
            assert lo <= v <= hi


def test_plans_stay_on_the_jvm(spark):
    from delayscope.operators import evaluation as ev
    from delayscope.plans import analytical, explore, scoring

    root = data_root("sf0.001")
    a = stored_analytical(spark, root)
    scored = a.select(F.lit("m").alias("model"), "is_late", F.col("estimated_delivery_days").alias("score"))
    frames = [
        analytical.analytical_table(spark, root),
        explore.run_postcode_centroids(spark, root),
        ev.roc_curve(scored),
        ev.threshold_sweep(scored),
        stratified_split(a.select("order_id", "is_late")),
        scoring.run_request_features(spark, root),
    ]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
