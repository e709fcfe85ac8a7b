"""The random forest: its trees, how they are spread over tasks, and saved models."""

import pytest
from pyspark.sql import functions as F

from delayscope.operators import forest
from delayscope.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from delayscope.operators.models import ModelSettings, fit_model


@pytest.fixture(scope="module")
def orders(spark):
    """Made-up orders for the test: those with a high first number or of category x are late."""
    n = F.col("id") % 40
    columns = [n.cast("double").alias(NUMERIC_FEATURES[0]), *(F.lit(1.0).alias(c) for c in NUMERIC_FEATURES[1:])]
    columns += [F.when(F.col("id") % 7 == 0, "x").otherwise("y").alias(CATEGORICAL_FEATURES[0]), *(F.lit("z").alias(c) for c in CATEGORICAL_FEATURES[1:])]
    late = ((n >= 30) | (F.col("id") % 7 == 0)).cast("int").alias("is_late")
    return spark.range(0, 1400, 1, 2).select(F.col("id").alias("order_id"), late, *columns)


@pytest.mark.parametrize("branch_rows", [forest.BRANCH_ROWS, 600])
def test_numbers_and_categories_are_learned_in_one_task_or_many(spark, orders, monkeypatch, tmp_path, branch_rows):
    monkeypatch.setattr(forest, "BRANCH_ROWS", branch_rows)
    fitted = fit_model("forest", orders, ModelSettings(forest_trees=12))
    rows = fitted.score(orders).select("order_id", "is_late", "score").collect()
    assert min(r.score for r in rows if r.is_late) > max(r.score for r in rows if not r.is_late)
    assert sum(fitted.model.featureImportances) == pytest.approx(1)
    fitted.model.save(str(tmp_path / "model"))
    fitted.model = forest.ForestModel.load(str(tmp_path / "model"))
    assert {r.order_id: r.score for r in fitted.score(orders).collect()} == {r.order_id: r.score for r in rows}


def test_deep_trees_need_no_job_for_each_level(spark, orders):
    noisy = orders.withColumn("is_late", (F.xxhash64("order_id") % 2 == 0).cast("int")).withColumn(NUMERIC_FEATURES[1], F.rand(1))
    encoder = fit_model("forest", noisy, ModelSettings(forest_trees=1)).encoder
    spark.sparkContext.setJobGroup("forest", "forest")
    fit_model("forest", noisy, ModelSettings(forest_trees=20, forest_min_leaf=1), encoder=encoder)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("forest")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 10
