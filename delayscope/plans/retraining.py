"""Does scheduled retraining pay? Each quarter is predicted by a model fitted on what was
known when it began, and by the first such model."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators import evaluation as ev
from delayscope.operators.features import MODEL_FEATURES, check_feature_contract
from delayscope.operators.models import ModelSettings, fit_model, score_rows, side_by_side
from delayscope.plans.analytical import stored_analytical
from delayscope.session import ensure_checkpointing, stored_table

_SCHEMA = "quarter date, n_train bigint, n_test bigint, n_late bigint, roc_auc double, stale_roc_auc double"


def quarterly_retraining(analytical: DataFrame, min_late: int = 50, settings: ModelSettings | None = None) -> DataFrame:
    """One row for each quarter with orders and at least `min_late` late ones to learn from:
    (quarter, n_train, n_test, n_late, roc_auc, stale_roc_auc).

    A quarter's boosting model learns from the orders delivered before its first midnight
    and is tested on those bought in it; later deliveries have no part in it. The stale
    figures are those of the earliest reported quarter's model. A quarter without late or
    without punctual orders has no ROC-AUC."""
    spark = analytical.sparkSession
    check_feature_contract(analytical.columns)
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = analytical.select("order_id", *MODEL_FEATURES, "is_late", F.to_date(F.date_trunc("quarter", bought)).alias("quarter"), delivered.alias("known"))
    orders = stored_table(orders, "quarters")
    tests = {r.quarter: r for r in orders.groupBy("quarter").agg(F.count("*").alias("n"), F.sum("is_late").alias("late")).orderBy("quarter").collect()}
    if not tests:
        return spark.createDataFrame([], _SCHEMA)
    before = {q: F.col("known") < F.lit(q).cast("timestamp_ntz") for q in tests}  # a few quarters a decade
    counts = [c for b in before.values() for c in (F.count_if(b), F.count_if(b & (F.col("is_late") == 1)))]
    counts = orders.agg(*(c.alias(f"c{i}") for i, c in enumerate(counts))).first()
    trains = {q: (counts[2 * i], counts[2 * i + 1]) for i, q in enumerate(tests) if counts[2 * i + 1] >= min_late}
    if not trains:
        return spark.createDataFrame([], _SCHEMA)

    models = side_by_side([partial(fit_model, "boosting", orders.where(before[q]), settings) for q in trains])
    scored = [
        score_rows(model, orders.where(F.col("quarter") == F.lit(q))).withColumn("model", F.lit(f"{kind} {q}"))
        for q, own in zip(trains, models)
        for kind, model in (("new", own), ("stale", models[0]))
    ]
    ensure_checkpointing(spark)
    aucs = {r.model: r.roc_auc for r in ev.roc_auc(reduce(DataFrame.unionByName, scored).checkpoint()).collect()}
    rows = [(q, n, tests[q].n, tests[q].late, aucs.get(f"new {q}"), aucs.get(f"stale {q}")) for q, (n, _) in trains.items()]
    return spark.createDataFrame(rows, _SCHEMA)


def run_quarterly_retraining(spark: SparkSession, root: str) -> DataFrame:
    return quarterly_retraining(stored_analytical(spark, root))
