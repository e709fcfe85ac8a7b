"""Boosted trees: the same model from one task and from many, and few jobs for many trees."""

import pytest
from pyspark.sql import functions as F

from delayscope.operators import boosting, forest
from delayscope.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from delayscope.operators.models import ModelSettings, fit_encoder, fit_model


@pytest.fixture(scope="module")
def orders(spark):
    """Made-up orders for the test: those with a high first number or of category x are mostly late."""
    n = F.col("id") % 40
    columns = [n.cast("double").alias(NUMERIC_FEATURES[0]), *(F.lit(1.0).alias(c) for c in NUMERIC_FEATURES[1:])]
    columns += [F.when(F.col("id") % 7 == 0, "x").otherwise("y").alias(CATEGORICAL_FEATURES[0]), *(F.lit("z").alias(c) for c in CATEGORICAL_FEATURES[1:])]
    late = (((n >= 30) | (F.col("id") % 7 == 0)) != (F.col("id") % 11 == 0)).cast("int").alias("is_late")
    return spark.range(0, 1400, 1, 2).select(F.col("id").alias("order_id"), late, *columns)


def test_one_task_and_many_learn_the_same(spark, orders, monkeypatch, tmp_path):
    settings, found = ModelSettings(boosting_rounds=6), []
    for rows in (forest.BRANCH_ROWS, 600):
        monkeypatch.setattr(forest, "BRANCH_ROWS", rows)
        monkeypatch.setattr(boosting, "TREES_TO_STORE", 2)
        fitted = fit_model("boosting", orders, settings)
        found.append({r.order_id: r.score for r in fitted.score(orders).collect()})
    assert found[1] == pytest.approx(found[0])
    expected = {i: i % 40 >= 30 or i % 7 == 0 for i in range(1400)}
    assert all((found[0][i] > 0.5) == late for i, late in expected.items())
    fitted.model.save(str(tmp_path / "model"))
    fitted.model = boosting.BoostedModel.load(str(tmp_path / "model"))
    assert {r.order_id: r.score for r in fitted.score(orders).collect()} == found[1]


def test_more_trees_need_no_more_jobs(spark, orders):
    encoder = fit_encoder(orders)
    spark.sparkContext.setJobGroup("boosting", "boosting")
    fitted = fit_model("boosting", orders, ModelSettings(boosting_rounds=20, boosting_holdout=0.0), encoder=encoder)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert fitted.model.parts.count() == 20 and 0 < len(jobs) <= 10
