"""Jobs on the causes and effects of late deliveries, over the raw tables under a root
folder, and their results stated in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayscope.operators import delays
from delayscope.plans.analytical import stored_analytical, with_analytical
from delayscope.sources.tables import read_raw


def run_monthly_state_trend(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per purchase month and customer state."""
    return delays.monthly_state_trend(stored_analytical(spark, root))


def run_seller_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Sellers ranked by how often their parcels arrive late."""
    return delays.seller_lateness(stored_analytical(spark, root))


def run_late_order_causes(spark: SparkSession, root: str) -> DataFrame:
    """Whether the seller, the carrier or both made each late order late."""
    return delays.late_order_causes(stored_analytical(spark, root), read_raw(spark, root, "order_items"))


def run_disruption_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which deliveries to a state broke down."""
    return delays.disruption_alerts(read_raw(spark, root, "shop_orders"), read_raw(spark, root, "customers"))


def run_buyer_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often buyers come back after a late and after a punctual first delivery."""
    return delays.buyer_return_rates(read_raw(spark, root, "shop_orders"), read_raw(spark, root, "customers"))


MONTHLY_STATE_TREND_SQL = with_analytical("""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, customer_state, count(*) AS orders,
  CAST(sum(is_late) AS BIGINT) AS late_orders, 100.0 * sum(is_late) / count(*) AS late_rate
FROM analytical WHERE customer_state IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10
""")

SELLER_LATENESS_SQL = with_analytical("""
SELECT CAST(row_number() OVER (ORDER BY 100.0 * sum(is_late) / count(*) DESC, primary_seller_id) AS INTEGER) AS rank,
  primary_seller_id AS seller_id, count(*) AS orders, CAST(sum(is_late) AS BIGINT) AS late_orders,
  100.0 * sum(is_late) / count(*) AS late_rate, quantile_cont(distance_km, 0.5) AS median_distance_km
FROM analytical WHERE primary_seller_id IS NOT NULL GROUP BY primary_seller_id HAVING count(*) >= 30
""")

LATE_ORDER_CAUSES_SQL = with_analytical("""
WITH due AS (SELECT order_id, max(shipping_limit_date) AS deadline FROM order_items GROUP BY 1), late AS (
  SELECT a.*, date_diff('microsecond', deadline, order_delivered_carrier_date) AS delay,
    date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) AS overrun
  FROM analytical a LEFT JOIN due USING (order_id) WHERE is_late = 1
)
SELECT order_id, primary_seller_id AS seller_id, days_late, delay / 86400000000.0 AS handover_delay_days,
  CASE WHEN delay IS NULL THEN 'unknown' WHEN delay <= 0 THEN 'carrier' WHEN overrun <= delay THEN 'seller' ELSE 'both' END AS cause
FROM late
""")

DISRUPTION_ALERTS_SQL = """
WITH o AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_status IS DISTINCT FROM 'canceled' AND order_status IS DISTINCT FROM 'unavailable'
    AND (order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL)
), c AS (
  SELECT CAST(date_trunc('week', order_estimated_delivery_date) AS DATE) AS week, customer_state, count(*) AS due_orders,
    count(*) FILTER (order_delivered_customer_date IS NULL OR order_delivered_customer_date > order_estimated_delivery_date) AS overdue_orders
  FROM o JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) USING (customer_id)
  WHERE customer_state IS NOT NULL AND order_estimated_delivery_date IS NOT NULL GROUP BY 1, 2
), h AS (
  SELECT c.week, c.customer_state, c.due_orders, c.overdue_orders, sum(b.due_orders) AS n, sum(b.overdue_orders) AS k
  FROM c JOIN c b ON b.customer_state = c.customer_state AND b.week < c.week AND b.week >= c.week - 56
  GROUP BY ALL
), r AS (
  SELECT *, overdue_orders / due_orders AS overdue_rate, (k + 1) / (n + 2) AS usual_rate FROM h
  WHERE due_orders >= 10 AND n >= 30 AND week + 7 <= (SELECT max(order_purchase_timestamp) FROM shop_orders)
)
SELECT week, customer_state, due_orders, overdue_orders, overdue_rate, usual_rate,
  overdue_rate > usual_rate + 3 * sqrt(usual_rate * (1 - usual_rate) / due_orders) AS alert
FROM r
"""

BUYER_RETURN_RATES_SQL = """
WITH o AS (
  SELECT DISTINCT customer_unique_id AS buyer, s.* FROM shop_orders s JOIN customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), f AS (
  SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY buyer ORDER BY order_purchase_timestamp, order_id) = 1
), j AS (
  SELECT f.*, EXISTS (
    SELECT 1 FROM o WHERE o.buyer = f.buyer AND o.order_id <> f.order_id AND o.order_purchase_timestamp > f.order_delivered_customer_date
      AND o.order_purchase_timestamp <= f.order_delivered_customer_date + INTERVAL 180 DAYS
  ) AS back
  FROM f WHERE order_status = 'delivered' AND order_estimated_delivery_date IS NOT NULL
    AND order_delivered_customer_date + INTERVAL 180 DAYS <= (SELECT max(order_purchase_timestamp) FROM shop_orders)
)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
  CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS is_late, count(*) AS buyers,
  count(*) FILTER (back) AS returned_buyers, 100.0 * count(*) FILTER (back) / count(*) AS return_rate
FROM j GROUP BY 1, 2
"""
