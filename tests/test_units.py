"""Small-case tests of the operators' edge semantics, on rows the tests build."""

from __future__ import annotations


import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from delayscope.functions.columns import band_index, flag, fractional_days, great_circle_km
from delayscope.functions.quantiles import exact_quantiles
from delayscope.operators import dashboard, evaluation, explore
from delayscope.operators.orders import calendar_features, label_orders, route_flags
from delayscope.operators.preprocess import FeatureEncoder, category_vocabulary
from delayscope.operators.rollups import item_rollup

TS = "timestamp_ntz"


def test_label_is_strictly_after_estimate(spark):
    rows = [
        ("a", "c", "delivered", "2018-01-01 00:00:00", "2018-01-05 00:00:00", "2018-01-05 00:00:00"),
        ("b", "c", "delivered", "2018-01-01 00:00:00", "2018-01-05 12:00:00", "2018-01-05 00:00:00"),
        ("b", "c", "delivered", "2018-01-01 00:00:00", "2018-01-05 12:00:00", "2018-01-05 00:00:00"),
        ("c", "c", "Delivered", "2018-01-01 00:00:00", "2018-01-05 12:00:00", "2018-01-05 00:00:00"),
        ("d", "c", "delivered", "2018-01-01 00:00:00", None, "2018-01-05 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, p string, d string, e string")
    df = df.select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("p").cast(TS).alias("order_purchase_timestamp"),
        F.lit(None).cast(TS).alias("order_approved_at"),
        F.lit(None).cast(TS).alias("order_delivered_carrier_date"),
        F.col("d").cast(TS).alias("order_delivered_customer_date"),
        F.col("e").cast(TS).alias("order_estimated_delivery_date"),
    )
    out = {r["order_id"]: r for r in label_orders(df).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"]["is_late"] == 0 and out["a"]["days_late"] == 0.0
    assert out["b"]["is_late"] == 1 and out["b"]["days_late"] == 0.5
    assert out["b"]["actual_delivery_days"] == 4.5


def test_great_circle(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, None, 0.0, 1.0)], "a double, b double, c double, d double")
    r = df.select(great_circle_km("a", "b", "c", "d").alias("km")).collect()
    assert r[0]["km"] == pytest.approx(111.194927, abs=1e-6)
    assert r[1]["km"] is None


def test_calendar_and_flags(spark):
    df = spark.createDataFrame([("2017-01-01 10:00:00", None, "SP", 1)], "t string, s string, c string, n long")
    df = df.select(F.col("t").cast(TS).alias("ts"), F.col("s").alias("seller_state"), F.col("c").alias("customer_state"), F.col("n").alias("n_sellers"))
    r = route_flags(calendar_features(df, "ts")).first()
    assert (r["purchase_day_of_week"], r["purchase_is_weekend"], r["purchase_week_of_year"], r["purchase_year"]) == (6, 1, 52, 2017)
    assert r["same_state"] == 0 and r["is_sao_paulo_seller"] == 0 and r["multi_seller_order"] == 0


def test_right_closed_bands(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (50.1,), (5000.0,), (5001.0,)], "x double")
    got = [r["b"] for r in df.select(band_index("x", dashboard.DISTANCE_EDGES).alias("b")).collect()]
    assert got == [None, 1, 2, 6, None]


def _items(spark, rows):
    return spark.createDataFrame(
        rows, "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price double, freight_value double"
    )


def _products(spark, rows):
    return spark.createDataFrame(
        rows,
        "product_id string, product_category_name string, product_name_lenght double, product_description_lenght double, "
        "product_photos_qty double, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double",
    )


def test_item_rollup_null_weight_and_primary_item(spark):
    items = _items(
        spark,
        [
            ("o1", 1, "p1", "s1", None, 10.0, 2.0),
            ("o2", 1, "p2", "s1", None, 5.0, 1.0),
            ("o2", 2, "p3", "s2", None, 5.0, 1.0),
            ("o2", 3, "p2", "s3", None, None, 1.0),
        ],
    )
    products = _products(
        spark,
        [
            ("p1", "cat_a", 10.0, 100.0, 1.0, None, 1.0, 1.0, None),
            ("p2", None, None, None, None, 100.0, 1.0, 2.0, 3.0),
            ("p3", "cat_b", 10.0, 100.0, 2.0, 0.0, 1.0, 1.0, 1.0),
        ],
    )
    translation = spark.createDataFrame([("cat_a", "Category A")], "product_category_name string, product_category_name_english string")
    out = {r["order_id"]: r for r in item_rollup(items, products, translation).collect()}
    o1 = out["o1"]
    assert o1["total_weight_g"] == 0.0 and o1["max_volume_cm3"] is None and o1["primary_category"] == "Category A"
    o2 = out["o2"]
    assert o2["primary_seller_id"] == "s1" and o2["primary_category"] == "unknown"
    assert o2["n_items"] == 3 and o2["n_distinct_products"] == 2 and o2["n_sellers"] == 3
    assert o2["total_price"] == 10.0 and o2["max_volume_cm3"] == 6.0


def test_exact_median_small_and_sketch_paths(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).first()[0] == 2.5
    rng = np.random.default_rng(7)
    g = np.where(rng.random(20_000) < 0.34, 0, rng.integers(1, 20, 20_000))
    v = np.round(rng.normal(0, 10, 20_000), 1)
    pdf = pd.DataFrame({"g": g, "v": v})
    got = (
        exact_quantiles(spark.createDataFrame(pdf), "v", [0.1, 0.5, 0.99], ["g"], ["a", "b", "c"], accuracy=200, small_group_rows=500)
        .toPandas()
        .set_index("g")
        .sort_index()
    )
    want = pdf.groupby("g").v.quantile([0.1, 0.5, 0.99]).unstack()
    assert np.allclose(got[["a", "b", "c"]].values, want.values, atol=1e-9)


def test_review_panel_needs_more_than_fifty(spark):
    def view(n):
        return spark.createDataFrame([(i % 2, 1 + i % 5) for i in range(n)], "is_late int, review_score int")

    assert dashboard.review_panel(view(50)).count() == 0
    assert dashboard.review_panel(view(51)).count() == 5


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = {(r["x"], r["y"]): r["r"] for r in explore.correlation_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] is None and out[("b", "b")] is None and out[("a", "a")] == 1.0


def test_vocabulary_rare_slot(spark):
    rows = [("A",)] * 30 + [("B",)] * 29
    df = spark.createDataFrame(rows, "customer_state string")
    vocab = {r["level"]: (r["slot"], r["is_rare"]) for r in category_vocabulary(df, ["customer_state"]).collect()}
    assert vocab == {"A": (0, False), "B": (1, True)}
    enc = FeatureEncoder.fit(df.withColumn("x", F.lit(1.0)), ["x"], ["customer_state"])
    probe = spark.createDataFrame([("A",), ("B",), ("Z",)], "customer_state string").withColumn("x", F.lit(1.0))
    got = [r["features"][1:] for r in enc.encode(probe).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 1.0]]


def _scored(spark, scores, labels, model="m"):
    return spark.createDataFrame([(model, int(y), float(s)) for s, y in zip(scores, labels)], "model string, is_late int, score double")


def test_areas_and_brier(spark):
    s = _scored(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])
    assert evaluation.roc_auc(s).first()["roc_auc"] == pytest.approx(0.75)
    assert evaluation.average_precision(s).first()["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    assert evaluation.brier_score(s).first()["brier"] == pytest.approx(0.158125)
    neg = s.withColumn("score", -F.col("score"))
    assert evaluation.roc_auc(neg).first()["roc_auc"] == pytest.approx(0.25)


def test_threshold_metrics_and_cost(spark):
    rows = [("m", 1, 0.9)] * 833 + [("m", 1, 0.0)] * 732 + [("m", 0, 0.9)] * 1903 + [("m", 0, 0.0)] * 15826
    s = spark.createDataFrame(rows, "model string, is_late int, score double")
    r = evaluation.threshold_metrics(s, 0.5).first()
    assert (round(r["accuracy"], 4), round(r["precision"], 4), round(r["recall"], 4), round(r["f1"], 4)) == (0.8634, 0.3045, 0.5323, 0.3874)
    b = {x["ratio"]: x for x in evaluation.best_threshold(s).collect()}
    assert b[5]["cost"] == 5563 and b[5]["baseline_cost"] == 7825 and round(b[5]["saving"], 3) == 0.289


def test_flag_null_is_zero(spark):
    df = spark.createDataFrame([(None,)], "x int")
    assert df.select(flag(F.col("x") > 1).alias("f")).first()["f"] == 0


def test_fractional_days(spark):
    df = spark.createDataFrame([("2018-01-01 00:00:00", "2018-01-02 06:00:00")], "a string, b string")
    df = df.select(F.col("a").cast(TS).alias("a"), F.col("b").cast(TS).alias("b"))
    assert df.select(fractional_days("b", "a").alias("d")).first()["d"] == 1.25
    assert df.select(fractional_days("a", "b").alias("d")).first()["d"] == -1.25


def test_csv_reader_binds_by_name_and_nulls_bad_values(spark, tmp_path):
    # Made-up export for the test: columns out of order, an extra column, NA tokens and a bad date.
    text = (
        "price,order_id,order_item_id,product_id,seller_id,shipping_limit_date,freight_value,extra\n"
        "10.5,o1,1,p1,s1,2018-01-02 10:00:00,NA,x\n"
        "abc,o2,2,p2,s2,not a date,1.25,y\n"
    )
    path = tmp_path / "items.csv"
    path.write_text(text, encoding="utf-8")
    from delayscope.sources.tables import read_raw_csv

    df = read_raw_csv(spark, str(path), "order_items")
    assert df.columns[:7] == ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
    assert df.columns[-1] == "extra"
    rows = {r["order_id"]: r for r in df.collect()}
    assert rows["o1"]["price"] == 10.5 and rows["o1"]["freight_value"] is None and rows["o1"]["order_item_id"] == 1
    assert rows["o2"]["price"] is None and rows["o2"]["shipping_limit_date"] is None


def test_score_histogram_by_variant(spark):
    df = spark.createDataFrame([("raw", 0.1), ("raw", 0.9), ("cal", 0.2), ("cal", 0.2)], "variant string, score double")
    h = explore.class_histogram(df, "score", "variant", 40)
    assert h.where("variant = 'raw'").count() == 40 and h.where("variant = 'raw'").agg(F.sum("n")).first()[0] == 2
    cal = h.where("variant = 'cal'").collect()
    assert len(cal) == 1 and cal[0]["n"] == 2 and cal[0]["density"] is None


def test_drift_index_of_moved_and_unmoved_features(spark):
    import math

    from delayscope.operators.drift import population_stability

    history = spark.createDataFrame([(float(i), "ab"[i % 2]) for i in range(1, 101)], "x double, t string")
    requests = spark.createDataFrame([(float(i + 50), "a" if i % 4 else None) for i in range(1, 101)], "x double, t string")
    same = population_stability(history, history.unionAll(history), ["x"], ["t"]).collect()
    assert all(abs(r.psi) < 1e-12 and not r.drifted for r in same)
    found = {r.feature: r for r in population_stability(history, requests, ["x"], ["t"]).collect()}
    term = lambda r, h: (r - h) * math.log(r / h)
    assert abs(found["t"].psi - term(0.75, 0.5) - term(0.0001, 0.5) - term(0.25, 0.0001)) < 1e-9
    assert (found["t"].history_missing, found["t"].request_missing) == (0, 0.25)
    assert abs(found["x"].psi - 5 * term(0.0001, 0.1) - term(0.6, 0.1)) < 1e-9 and found["x"].drifted
    assert population_stability(history, requests.where("false"), ["x"], ["t"]).collect() == []


def test_group_thresholds_beat_the_shared_one(spark):
    from delayscope.operators.evaluation import group_thresholds

    rows = [(g, i / 100, int(i + shift > 60)) for g, shift in (("A", 0), ("B", 30), (None, 0), ("few", 0)) for i in range(100 if g != "few" else 5)]
    found = {r.state: r for r in group_thresholds(spark.createDataFrame(rows, "state string, score double, is_late int"), "state", 5, 50).collect()}

    def cost(group, t):
        return sum(5 * (late and s < t) + (not late and s >= t) for g, s, late in rows if group in (g, "all"))

    grid = [i / 200 for i in range(10, 191)]
    shared = min(grid, key=lambda t: (cost("all", t), t))
    assert found.keys() == {"A", "B"}
    for g, r in found.items():
        best = min(grid, key=lambda t: (cost(g, t), t))
        assert (r.threshold, r.cost, r.shared_threshold, r.shared_cost) == (best, cost(g, best), shared, cost(g, shared))
