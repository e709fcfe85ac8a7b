"""The analytical table: one row per delivered order with 53 columns.

Plan shape: label and de-duplicate orders and join their customers (one shuffle on
customer id, while the rows are narrow), then join the item and payment rollups
(already hash-partitioned on order id, so only the orders move) and the primary
seller (a small lookup that adaptive execution broadcasts). Customers and sellers get
their postcode centres beforehand, so the wide order rows don't move for these. Derived columns are projections in the same codegen stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators.geo import attach_centre, attach_distance, postcode_centroids
from delayscope.operators.orders import FEATURE_COLUMNS, LABEL_COLUMNS, ORDER_COLUMNS, label_orders, order_features
from delayscope.operators.rollups import ITEM_ROLLUP_COLUMNS, PAYMENT_ROLLUP_COLUMNS, item_rollup, payment_rollup
from delayscope.session import input_key, stored_table
from delayscope.sources.sinks import write_report
from delayscope.sources.tables import read_all_raw

CUSTOMER_COLUMNS = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
SELLER_COLUMNS = ["seller_zip_code_prefix", "seller_city", "seller_state"]
COORDINATE_COLUMNS = ["customer_lat", "customer_lng", "seller_lat", "seller_lng", "distance_km"]

ANALYTICAL_COLUMNS = (
    ORDER_COLUMNS
    + LABEL_COLUMNS
    + CUSTOMER_COLUMNS
    + ITEM_ROLLUP_COLUMNS
    + PAYMENT_ROLLUP_COLUMNS
    + SELLER_COLUMNS
    + COORDINATE_COLUMNS
    + FEATURE_COLUMNS
)


def build_analytical(
    tables: dict[str, DataFrame], hub_state: str = "SP", centroids: DataFrame | None = None, base: DataFrame | None = None
) -> DataFrame:
    """The 53-column analytical table from the nine raw tables (a lazy plan). `base` takes
    the place of the labelled delivered orders, for the same columns of other orders."""
    # Copies of an order share its customer, so dropping them and the customer join need one shuffle.
    base = label_orders(tables["shop_orders"].repartition("customer_id")) if base is None else base
    items = item_rollup(tables["order_items"], tables["products"], tables["category_translation"])
    pays = payment_rollup(tables["order_payments"])
    # Customer and seller ids are unique in their tables, so these are plain lookups.
    cent = centroids if centroids is not None else postcode_centroids(tables["geolocation"])
    customers = attach_centre(tables["customers"].select("customer_id", *CUSTOMER_COLUMNS), cent, "customer")
    sellers = attach_centre(tables["sellers"].select(F.col("seller_id").alias("_sid"), *SELLER_COLUMNS), cent, "seller")

    df = base.join(customers, "customer_id", "left")
    df = df.join(items, "order_id", "inner").join(pays, "order_id", "left")
    df = df.join(sellers, F.col("primary_seller_id") == F.col("_sid"), "left").drop("_sid")
    df = order_features(attach_distance(df), hub_state)
    return df.select(*ANALYTICAL_COLUMNS)


CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def open_orders(tables: dict[str, DataFrame], hub_state: str = "SP") -> DataFrame:
    """The analytical columns of orders still on their way (with items and in none of the
    closed statuses), each once. The label columns are null."""
    orders = tables["shop_orders"].where(~F.col("order_status").isin(*CLOSED_STATUSES)).select(*ORDER_COLUMNS).distinct()
    labels = {"is_late": "int", "actual_delivery_days": "double", "days_late": "double"}
    return build_analytical(tables, hub_state, base=orders.withColumns({c: F.lit(None).cast(t) for c, t in labels.items()}))


def analytical_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the analytical table from the raw tables stored under `root` (lazy)."""
    return build_analytical(read_all_raw(spark, root))


_STORED: dict[tuple, DataFrame] = {}


def stored_analytical(spark: SparkSession, root: str) -> DataFrame:
    """The analytical table of `root`, built once for each state of its input files
    and kept as Parquet in the shared checkpoint folder, so the statistics, lookups
    and models computed from it read only the columns and rows they need."""
    key = input_key(spark, root)
    df = _STORED.get(key)
    if df is None:
        df = stored_table(analytical_table(spark, root), "analytical")
        _STORED[key] = df
    return df


def population_funnel(tables: dict[str, DataFrame], status: str = "delivered") -> DataFrame:
    """Distinct orders left after each filter and join of the build, in one scan:
    all, delivered, both dates, with customer (left), with items (inner), with
    payments (left), with seller (left)."""
    orders = tables["shop_orders"].select(
        "order_id", "order_status", "order_delivered_customer_date", "order_estimated_delivery_date"
    ).distinct()
    item_orders = tables["order_items"].select(F.col("order_id").alias("_iid")).distinct()
    o = orders.join(item_orders, F.col("order_id") == F.col("_iid"), "left")
    delivered = F.col("order_status") == F.lit(status)
    both = delivered & F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    with_items = both & F.col("_iid").isNotNull()
    counts = o.agg(
        F.count(F.lit(1)).alias("c1"),
        F.count_if(delivered).alias("c2"),
        F.count_if(both).alias("c3"),
        F.count_if(with_items).alias("c5"),
    )
    steps = [
        (1, "all_orders", "c1"),
        (2, "delivered", "c2"),
        (3, "both_dates", "c3"),
        (4, "with_customer", "c3"),
        (5, "with_items", "c5"),
        (6, "with_payments", "c5"),
        (7, "with_seller", "c5"),
    ]
    rows = F.array(
        *[F.struct(F.lit(i).alias("step_no"), F.lit(s).alias("step"), F.col(c).alias("n")) for i, s, c in steps]
    )
    prev = F.array(*[F.col(steps[max(0, j - 1)][2]) for j in range(len(steps))])
    long = counts.select(F.posexplode(rows).alias("j", "r"), prev.alias("prev"))
    return long.select(
        F.col("r.step_no").cast("int").alias("step_no"),
        F.col("r.step").alias("step"),
        F.col("r.n").cast("long").alias("n_orders"),
        F.when(F.col("j") == 0, F.lit(0)).otherwise(F.col("prev")[F.col("j")] - F.col("r.n")).cast("long").alias("dropped"),
    )


def write_analytical(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the analytical table as Parquet (Snappy)."""
    df.write.mode(mode).parquet(path)


def build_and_write(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Build the table, write it to `out_dir/table`, and beside it, as `out_dir/funnel`, the
    number of orders left after each filter and join. Returns the written table, so that
    later stages start from storage, not from the lineage of the build."""
    tables = read_all_raw(spark, root)
    table = build_analytical(tables)
    write_analytical(table, os.path.join(out_dir, "table"))
    write_report(population_funnel(tables), os.path.join(out_dir, "funnel"))
    return spark.read.schema(table.schema).parquet(os.path.join(out_dir, "table"))


# DuckDB twin of the analytical build, over views named like the raw tables.
ANALYTICAL_TABLE_SQL = """
WITH lab AS (
  SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders
  WHERE order_status = 'delivered'
    AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), labeled AS (
  SELECT *,
    CAST(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS INTEGER) AS is_late,
    date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS actual_delivery_days,
    date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS days_late
  FROM lab
), prod AS (
  SELECT p.product_id,
    COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category,
    p.product_weight_g, p.product_length_cm * p.product_height_cm * p.product_width_cm AS vol,
    p.product_photos_qty, p.product_description_lenght
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
), it AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
    pr.category, pr.product_weight_g, pr.vol, pr.product_photos_qty, pr.product_description_lenght,
    ROW_NUMBER() OVER (PARTITION BY i.order_id ORDER BY i.price DESC NULLS LAST, i.order_item_id) AS rn
  FROM order_items i LEFT JOIN prod pr ON i.product_id = pr.product_id
), item_roll AS (
  SELECT order_id,
    CAST(count(order_item_id) AS BIGINT) AS n_items,
    CAST(count(DISTINCT product_id) AS BIGINT) AS n_distinct_products,
    CAST(count(DISTINCT seller_id) AS BIGINT) AS n_sellers,
    CAST(COALESCE(sum(price), 0) AS DOUBLE) AS total_price,
    CAST(COALESCE(sum(freight_value), 0) AS DOUBLE) AS total_freight,
    max(price) AS max_item_price,
    CAST(COALESCE(sum(product_weight_g), 0) AS DOUBLE) AS total_weight_g,
    max(vol) AS max_volume_cm3,
    avg(product_photos_qty) AS avg_photos_qty,
    avg(product_description_lenght) AS avg_description_len,
    max(CASE WHEN rn = 1 THEN category END) AS primary_category,
    max(CASE WHEN rn = 1 THEN seller_id END) AS primary_seller_id
  FROM it GROUP BY order_id
), pay_ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY payment_value DESC, payment_sequential) AS rn
  FROM order_payments
), pay AS (
  SELECT order_id, sum(payment_value) AS total_payment_value,
    CAST(max(payment_installments) AS INTEGER) AS max_installments,
    CAST(count(*) AS BIGINT) AS n_payment_methods,
    max(CASE WHEN rn = 1 THEN payment_type END) AS payment_type
  FROM pay_ranked GROUP BY order_id
), cent AS (
  SELECT geolocation_zip_code_prefix AS zip,
    quantile_cont(geolocation_lat, 0.5) AS lat, quantile_cont(geolocation_lng, 0.5) AS lng
  FROM geolocation
  WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    AND geolocation_lat BETWEEN -33.75 AND 5.28 AND geolocation_lng BETWEEN -73.99 AND -34.79
  GROUP BY 1
), joined AS (
  SELECT l.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
    ir.n_items, ir.n_distinct_products, ir.n_sellers, ir.total_price, ir.total_freight, ir.max_item_price,
    ir.total_weight_g, ir.max_volume_cm3, ir.avg_photos_qty, ir.avg_description_len,
    ir.primary_category, ir.primary_seller_id,
    p.total_payment_value, p.max_installments, p.n_payment_methods, p.payment_type,
    s.seller_zip_code_prefix, s.seller_city, s.seller_state,
    cc.lat AS customer_lat, cc.lng AS customer_lng, sc.lat AS seller_lat, sc.lng AS seller_lng
  FROM labeled l
  JOIN item_roll ir ON l.order_id = ir.order_id
  LEFT JOIN pay p ON l.order_id = p.order_id
  LEFT JOIN customers c ON l.customer_id = c.customer_id
  LEFT JOIN sellers s ON ir.primary_seller_id = s.seller_id
  LEFT JOIN cent cc ON c.customer_zip_code_prefix = cc.zip
  LEFT JOIN cent sc ON s.seller_zip_code_prefix = sc.zip
), dist AS (
  SELECT *,
    pow(sin((radians(customer_lat) - radians(seller_lat)) / 2), 2)
      + cos(radians(seller_lat)) * cos(radians(customer_lat)) * pow(sin((radians(customer_lng) - radians(seller_lng)) / 2), 2) AS hav
  FROM joined
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
  is_late, actual_delivery_days, days_late,
  customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
  n_items, n_distinct_products, n_sellers, total_price, total_freight, max_item_price, total_weight_g,
  max_volume_cm3, avg_photos_qty, avg_description_len, primary_category, primary_seller_id,
  total_payment_value, max_installments, n_payment_methods, payment_type,
  seller_zip_code_prefix, seller_city, seller_state,
  customer_lat, customer_lng, seller_lat, seller_lng,
  2 * 6371.0 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END)) AS distance_km,
  CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
  CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_day_of_week,
  CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour,
  CAST(CASE WHEN isodow(order_purchase_timestamp) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS purchase_is_weekend,
  CAST(weekofyear(order_purchase_timestamp) AS INTEGER) AS purchase_week_of_year,
  date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0 AS estimated_delivery_days,
  CASE WHEN total_price = 0 THEN NULL ELSE total_freight / total_price END AS freight_ratio,
  CASE WHEN n_items = 0 THEN NULL ELSE total_price / n_items END AS price_per_item,
  CASE WHEN total_weight_g = 0 THEN NULL ELSE total_freight / total_weight_g END * 1000 AS freight_per_kg,
  CASE WHEN n_items = 0 THEN NULL ELSE total_weight_g / n_items END AS weight_per_item_g,
  CAST(CASE WHEN customer_state = seller_state THEN 1 ELSE 0 END AS INTEGER) AS same_state,
  CAST(CASE WHEN seller_state = 'SP' THEN 1 ELSE 0 END AS INTEGER) AS is_sao_paulo_seller,
  CAST(CASE WHEN n_sellers > 1 THEN 1 ELSE 0 END AS INTEGER) AS multi_seller_order
FROM dist
"""

POPULATION_FUNNEL_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, order_status, order_delivered_customer_date, order_estimated_delivery_date FROM shop_orders
), f AS (
  SELECT count(*) AS c1,
    count(*) FILTER (WHERE order_status = 'delivered') AS c2,
    count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                     AND order_estimated_delivery_date IS NOT NULL) AS c3,
    count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                     AND order_estimated_delivery_date IS NOT NULL
                     AND order_id IN (SELECT order_id FROM order_items)) AS c5
  FROM o
)
SELECT * FROM (
  SELECT 1 AS step_no, 'all_orders' AS step, c1 AS n_orders, 0 AS dropped FROM f
  UNION ALL SELECT 2, 'delivered', c2, c1 - c2 FROM f
  UNION ALL SELECT 3, 'both_dates', c3, c2 - c3 FROM f
  UNION ALL SELECT 4, 'with_customer', c3, 0 FROM f
  UNION ALL SELECT 5, 'with_items', c5, c3 - c5 FROM f
  UNION ALL SELECT 6, 'with_payments', c5, 0 FROM f
  UNION ALL SELECT 7, 'with_seller', c5, 0 FROM f
)
"""


def with_analytical(sql_body: str) -> str:
    """Prefix a query over `analytical` with the analytical build as a CTE; a body
    that starts with its own WITH list is appended to that CTE list."""
    body = sql_body.strip()
    if body[:4].upper() == "WITH":
        return f"WITH analytical AS ({ANALYTICAL_TABLE_SQL}),\n{body[4:]}"
    return f"WITH analytical AS ({ANALYTICAL_TABLE_SQL})\n{body}"


def run_build_analytical_table(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build the analytical table from the raw tables under `root`, write it as
    Parquet with its funnel (under the shared checkpoint folder unless `out_path` is
    given) and return the written table."""
    from delayscope.session import scratch_path

    path = out_path or scratch_path(spark, f"analytical_table_{uuid.uuid4().hex[:8]}")
    return build_and_write(spark, root, path)


def compose_sql(ctes: list[tuple[str, str]], body: str) -> str:
    """Chain named SQL blocks as CTEs ahead of a body (which may open its own
    WITH list); used to state a query's expected result in DuckDB SQL."""
    parts = [f"{name} AS ({sql})" for name, sql in ctes]
    b = body.strip()
    if b[:4].upper() == "WITH":
        return "WITH " + ",\n".join(parts) + ",\n" + b[4:]
    return "WITH " + ",\n".join(parts) + "\n" + b
