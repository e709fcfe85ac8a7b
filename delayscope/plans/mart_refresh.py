"""A dashboard mart that is kept up to date month by month.

The mart lies in a folder of versions. A refresh writes the months touched by new orders
or reviews into a version of its own and then appends the new list of months, so readers
see all of a refresh or nothing, and the files of other months stay as they are."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators.mart import MART_COLUMNS, build_mart, first_reviews
from delayscope.operators.orders import label_orders
from delayscope.plans.analytical import build_analytical
from delayscope.session import path_exists, stored_table

MART_SCHEMA = (
    "order_id string, is_late int, n_items bigint, max_installments int, same_state int, review_score int, days_late double, "
    "actual_delivery_days double, estimated_delivery_days double, distance_km double, total_price double, total_freight double, "
    "customer_state string, seller_state string, primary_category string, payment_type string, version string, purchase_month date"
)


# How Spark names the partition of rows without a month.
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _month_versions(spark: SparkSession, path: str) -> dict:
    """The version that holds each month, from the list appended last."""
    lists = os.path.join(path, "_months")
    if not path_exists(spark, lists):
        return {}
    rows = spark.read.schema("published_ns bigint, purchase_month date, version string").json(lists)
    newest = rows.join(F.broadcast(rows.agg(F.max("published_ns").alias("published_ns"))), "published_ns")
    return {r.purchase_month: r.version for r in newest.collect()}


def _read(spark: SparkSession, path: str, versions: dict) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], MART_SCHEMA).drop("version")
    folders = [os.path.join(path, f"version={version}", f"purchase_month={month or _NO_MONTH}") for month, version in versions.items()]
    return spark.read.schema(MART_SCHEMA).option("basePath", path).parquet(*folders).drop("version")


def _publish(rows: DataFrame, path: str, versions: dict, months: list) -> None:
    """Write `rows`, which hold all orders of `months`, and make them current."""
    spark, version = rows.sparkSession, uuid.uuid4().hex
    rows.write.partitionBy("purchase_month").option("compression", "snappy").parquet(os.path.join(path, f"version={version}"))
    now = time.time_ns()
    current = [(now, month, v) for month, v in (versions | dict.fromkeys(months, version)).items()]
    current = spark.createDataFrame(current, "published_ns bigint, purchase_month date, version string")
    current.coalesce(1).write.mode("append").json(os.path.join(path, "_months"))


def read_refreshed_mart(spark: SparkSession, path: str) -> DataFrame:
    """The 16 columns of the mart under `path`, as of the last refresh."""
    return _read(spark, path, _month_versions(spark, path)).select(*MART_COLUMNS)


def _added_rows(tables: dict[str, DataFrame], stored: DataFrame) -> DataFrame:
    """Mart rows of the delivered orders that the mart lacks. Only their items and
    payments are rolled up."""
    new = label_orders(tables["shop_orders"]).select("order_id").join(stored.select("order_id"), "order_id", "left_anti")
    new = stored_table(new.join(tables["order_items"].select("order_id"), "order_id", "left_semi"), "new-orders")
    own = {name: tables[name].join(new, "order_id", "left_semi") for name in ("shop_orders", "order_items", "order_payments", "order_reviews")}
    return build_mart(build_analytical(tables | own), own["order_reviews"], ("order_id",))


def refresh_mart(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Add delivered orders and first-review scores that the mart under `path` lacks, and
    report each of its months: (purchase_month, orders, added_orders, new_scores,
    rewritten). The first refresh of an empty folder builds the mart; one without news
    writes nothing."""
    versions = _month_versions(spark, path)
    stored = _read(spark, path, versions)
    added = stored_table(_added_rows(tables, stored), "added-orders")
    scores = first_reviews(tables["order_reviews"]).withColumnRenamed("review_score", "score")
    changed = stored.select("order_id", "purchase_month", "review_score").join(scores, "order_id")
    changed = stored_table(changed.where(~F.col("score").eqNullSafe(F.col("review_score"))).select("order_id", "purchase_month", "score"), "new-scores")

    news = added.select("purchase_month", F.lit(1).alias("added"), F.lit(0).alias("scored")).unionAll(
        changed.select("purchase_month", F.lit(0), F.lit(1))
    )
    news = news.groupBy("purchase_month").agg(F.sum("added").alias("added_orders"), F.sum("scored").alias("new_scores"))
    touched = {r.purchase_month: r for r in news.collect()}  # one row a month
    if touched:
        old = _read(spark, path, {month: version for month, version in versions.items() if month in touched})
        old = old.join(changed.select("order_id", "score"), "order_id", "left")
        old = old.withColumn("review_score", F.coalesce("score", "review_score")).drop("score")
        _publish(old.unionByName(added), path, versions, list(touched))

    counts = _read(spark, path, _month_versions(spark, path)).groupBy("purchase_month").agg(F.count(F.lit(1)).alias("orders"))
    found = [(month, r.added_orders, r.new_scores) for month, r in touched.items()]
    found = spark.createDataFrame(found, "purchase_month date, added_orders bigint, new_scores bigint")
    return counts.join(F.broadcast(found), "purchase_month", "left").select(
        "purchase_month",
        "orders",
        F.coalesce("added_orders", F.lit(0)).cast("long").alias("added_orders"),
        F.coalesce("new_scores", F.lit(0)).cast("long").alias("new_scores"),
        F.col("added_orders").isNotNull().alias("rewritten"),
    )
