"""Scoring and dashboard lookups computed from the analytical table: state
centres, route distances, option lists, feature defaults and overall statistics.

Each lookup is small (one row per state, route, option or a single row), but the
medians behind them range over every order, so they use the bracketed exact
quantile kernel rather than one in-memory sort per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.columns import join_one_row, year_month
from delayscope.functions.quantiles import exact_quantiles, multi_column_quantiles


def _long(df: DataFrame, side: str, state_col: str, lat_col: str, lng_col: str) -> DataFrame:
    return df.select(
        F.lit(side).alias("side"),
        F.col(state_col).alias("state"),
        F.explode(
            F.array(
                F.struct(F.lit("lat").alias("measure"), F.col(lat_col).alias("value")),
                F.struct(F.lit("lng").alias("measure"), F.col(lng_col).alias("value")),
            )
        ).alias("_m"),
    ).select("side", "state", "_m.measure", "_m.value")


def state_centroids(analytical: DataFrame, decimals: int = 4) -> DataFrame:
    """One centre per state: median customer coordinates over orders delivered to
    it, each value falling back to the median seller coordinate of orders shipped
    from it; states still lacking a value are left out."""
    long = _long(analytical, "c", "customer_state", "customer_lat", "customer_lng").unionByName(
        _long(analytical, "s", "seller_state", "seller_lat", "seller_lng")
    )
    med = exact_quantiles(long, "value", [0.5], ["side", "state", "measure"], ["m"])
    r = F.round(F.col("m"), decimals)
    wide = med.groupBy("state").agg(
        F.max(F.when((F.col("side") == "c") & (F.col("measure") == "lat"), r)).alias("c_lat"),
        F.max(F.when((F.col("side") == "c") & (F.col("measure") == "lng"), r)).alias("c_lng"),
        F.max(F.when((F.col("side") == "s") & (F.col("measure") == "lat"), r)).alias("s_lat"),
        F.max(F.when((F.col("side") == "s") & (F.col("measure") == "lng"), r)).alias("s_lng"),
    )
    return (
        wide.select(
            "state",
            F.coalesce("c_lat", "s_lat").alias("lat"),
            F.coalesce("c_lng", "s_lng").alias("lng"),
        )
        .where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    )


def route_distances(analytical: DataFrame, min_orders: int = 5, decimals: int = 1) -> DataFrame:
    """Median observed distance per directed seller-state -> customer-state route
    with at least `min_orders` orders that have a distance."""
    rows = analytical.where(
        F.col("distance_km").isNotNull() & F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()
    )
    med = exact_quantiles(rows, "distance_km", [0.5], ["seller_state", "customer_state"], ["m"], with_count="n_orders")
    return med.where(F.col("n_orders") >= min_orders).select(
        "seller_state", "customer_state", F.round("m", decimals).alias("distance_km"), F.col("n_orders").cast("long")
    )


def dimension_values(analytical: DataFrame, centroids: DataFrame) -> DataFrame:
    """Sorted distinct option values: categories, payment types, states with a
    centre and purchase months ('YYYY-MM'), numbered per dimension."""
    opts = (
        analytical.select(
            F.explode(
                F.array(
                    F.struct(F.lit("category").alias("dimension"), F.col("primary_category").alias("value")),
                    F.struct(F.lit("payment_type").alias("dimension"), F.col("payment_type").alias("value")),
                    F.struct(F.lit("month").alias("dimension"), year_month("order_purchase_timestamp").alias("value")),
                )
            ).alias("_d")
        )
        .select("_d.dimension", "_d.value")
        .unionByName(centroids.select(F.lit("state").alias("dimension"), F.col("state").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    # One window partition per dimension over its distinct values (a few hundred at most).
    w = Window.partitionBy("dimension").orderBy("value")
    return opts.select("dimension", "value", F.row_number().over(w).cast("int").alias("position"))


DEFAULT_FEATURES = ["max_volume_cm3", "avg_photos_qty", "avg_description_len", "n_payment_methods"]


def _wide_medians(df: DataFrame, columns: list[str], names: list[str] | None = None) -> DataFrame:
    """One row with the exact median of each column (null for a column without values)."""
    names = names or columns
    med = multi_column_quantiles(df, columns, [0.5], ["m"])
    row = med.agg(*[F.max(F.when(F.col("measure") == c, F.col("m"))).alias(n) for c, n in zip(columns, names)])
    return row


def feature_defaults(rows: DataFrame, columns: list[str] = DEFAULT_FEATURES) -> DataFrame:
    """Medians used to fill the features a scoring request does not supply."""
    return _wide_medians(rows, columns).select(*[F.col(c).cast("double") for c in columns])


def overall_stats(analytical: DataFrame) -> DataFrame:
    """Late rate, order count, typical distance, price, freight, promise and
    weight, and the purchase date range, in one row."""
    basic = analytical.agg(
        F.avg(F.col("is_late").cast("double")).alias("late_rate"),
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.to_date(F.min("order_purchase_timestamp")).alias("first_purchase_date"),
        F.to_date(F.max("order_purchase_timestamp")).alias("last_purchase_date"),
    )
    cols = ["distance_km", "total_price", "total_freight", "estimated_delivery_days", "total_weight_g"]
    names = ["median_distance_km", "median_total_price", "median_total_freight", "median_estimated_days", "median_weight_g"]
    meds = _wide_medians(analytical, cols, names)
    return join_one_row(basic, meds).select(
        "late_rate", "n_orders", *names, "first_purchase_date", "last_purchase_date"
    )


STATE_CENTROIDS_SQL = """
WITH c AS (
  SELECT customer_state AS state, round(quantile_cont(customer_lat, 0.5), 4) AS lat, round(quantile_cont(customer_lng, 0.5), 4) AS lng
  FROM analytical WHERE customer_state IS NOT NULL GROUP BY 1
), s AS (
  SELECT seller_state AS state, round(quantile_cont(seller_lat, 0.5), 4) AS lat, round(quantile_cont(seller_lng, 0.5), 4) AS lng
  FROM analytical WHERE seller_state IS NOT NULL GROUP BY 1
), j AS (
  SELECT COALESCE(c.state, s.state) AS state, COALESCE(c.lat, s.lat) AS lat, COALESCE(c.lng, s.lng) AS lng
  FROM c FULL OUTER JOIN s ON c.state = s.state
)
SELECT state, lat, lng FROM j WHERE lat IS NOT NULL AND lng IS NOT NULL
"""

ROUTE_DISTANCES_SQL = """
SELECT seller_state, customer_state, round(quantile_cont(distance_km, 0.5), 1) AS distance_km,
  CAST(count(*) AS BIGINT) AS n_orders
FROM analytical
WHERE distance_km IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 5
"""

DIMENSION_VALUES_SQL = (
    "WITH centres AS ("
    + STATE_CENTROIDS_SQL
    + """), opts AS (
  SELECT DISTINCT 'category' AS dimension, primary_category AS value FROM analytical WHERE primary_category IS NOT NULL
  UNION SELECT DISTINCT 'payment_type', payment_type FROM analytical WHERE payment_type IS NOT NULL
  UNION SELECT DISTINCT 'month', strftime(order_purchase_timestamp, '%Y-%m') FROM analytical
  UNION SELECT DISTINCT 'state', state FROM centres
)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM opts
"""
)

FEATURE_DEFAULTS_SQL = """
SELECT quantile_cont(max_volume_cm3, 0.5) AS max_volume_cm3, quantile_cont(avg_photos_qty, 0.5) AS avg_photos_qty,
  quantile_cont(avg_description_len, 0.5) AS avg_description_len,
  CAST(quantile_cont(n_payment_methods, 0.5) AS DOUBLE) AS n_payment_methods
FROM analytical
"""

OVERALL_STATS_SQL = """
SELECT avg(is_late) AS late_rate, CAST(count(*) AS BIGINT) AS n_orders,
  quantile_cont(distance_km, 0.5) AS median_distance_km, quantile_cont(total_price, 0.5) AS median_total_price,
  quantile_cont(total_freight, 0.5) AS median_total_freight,
  quantile_cont(estimated_delivery_days, 0.5) AS median_estimated_days,
  quantile_cont(total_weight_g, 0.5) AS median_weight_g,
  CAST(min(order_purchase_timestamp) AS DATE) AS first_purchase_date,
  CAST(max(order_purchase_timestamp) AS DATE) AS last_purchase_date
FROM analytical
"""
