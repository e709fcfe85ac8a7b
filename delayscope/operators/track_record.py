"""What was known of a seller when an order was bought: earlier deliveries, late ones.

Purchases and deliveries of a seller are one stream of events. Running counts are kept
within each day, and the totals of all earlier days enter as the day's first event, so
the events of a large seller spread over as many tasks as there are days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CARRIED, _PURCHASE, _DELIVERY = 0, 1, 2


def seller_track_record(analytical: DataFrame) -> DataFrame:
    """One row per order: (order_id, seller_id, prior_orders, prior_late, prior_late_rate),
    counted over the seller's other orders delivered strictly before this purchase. The
    rate is null without any; an order without a seller has none."""
    orders = analytical.select(
        "order_id", F.col("primary_seller_id").alias("seller_id"), "is_late", "order_purchase_timestamp", "order_delivered_customer_date"
    )
    known = orders.where(F.col("seller_id").isNotNull())
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    # An order delivered before its own purchase must not count itself.
    own = (delivered < bought).cast("int")
    purchases = known.select(
        "seller_id", bought.alias("at"), F.lit(_PURCHASE).alias("kind"), (-F.coalesce(own, F.lit(0))).cast("long").alias("n"),
        (-F.coalesce(own, F.lit(0)) * F.col("is_late")).cast("long").alias("late"), "order_id",
    )
    deliveries = known.where(delivered.isNotNull()).select(
        "seller_id", delivered.alias("at"), F.lit(_DELIVERY), F.lit(1).cast("long"), F.col("is_late").cast("long"), F.lit(None).cast("string")
    )
    events = purchases.unionAll(deliveries).withColumn("day", F.to_date("at"))

    arrived = F.col("kind") == _DELIVERY
    days = events.groupBy("seller_id", "day").agg(
        F.coalesce(F.sum(F.when(arrived, F.col("n"))), F.lit(0)).alias("n"), F.coalesce(F.sum(F.when(arrived, F.col("late"))), F.lit(0)).alias("late")
    )
    before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row a day
    carried = days.select(
        "seller_id", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(_CARRIED).alias("kind"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"),
        F.coalesce(F.sum("late").over(before), F.lit(0)).alias("late"), F.lit(None).cast("string").alias("order_id"), "day",
    )

    # Purchases come before deliveries of the same moment. Only deliveries and totals add up.
    so_far = Window.partitionBy("seller_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = {c: F.sum(F.when(F.col("kind") != _PURCHASE, F.col(c)).otherwise(0)).over(so_far) + F.col(c) for c in ("n", "late")}
    found = events.unionByName(carried).select("order_id", "seller_id", "kind", counted["n"].alias("n"), counted["late"].alias("late"))
    found = found.where(F.col("kind") == _PURCHASE).drop("kind")
    none = orders.where(F.col("seller_id").isNull()).select("order_id", "seller_id", F.lit(0).cast("long"), F.lit(0).cast("long"))
    return found.unionAll(none).select(
        "order_id",
        "seller_id",
        F.col("n").alias("prior_orders"),
        F.col("late").alias("prior_late"),
        F.try_divide(F.col("late").cast("double"), F.col("n").cast("double")).alias("prior_late_rate"),
    )


# DuckDB twin over the analytical table.
SELLER_TRACK_RECORD_SQL = """
SELECT a.order_id, a.primary_seller_id AS seller_id, count(b.order_id) AS prior_orders,
  CAST(coalesce(sum(b.is_late), 0) AS BIGINT) AS prior_late, sum(b.is_late) / CAST(count(b.order_id) AS DOUBLE) AS prior_late_rate
FROM analytical a LEFT JOIN analytical b
  ON b.primary_seller_id = a.primary_seller_id AND b.order_id <> a.order_id AND b.order_delivered_customer_date < a.order_purchase_timestamp
GROUP BY a.order_id, a.primary_seller_id
"""
