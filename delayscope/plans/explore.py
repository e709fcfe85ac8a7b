"""Exploratory-statistics jobs and the order-level building blocks of the
analytical table, each over the raw tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayscope.operators import explore
from delayscope.operators.geo import approx_postcode_centroids, postcode_centroids
from delayscope.operators.mart import FIRST_REVIEW_SQL, attach_reviews
from delayscope.operators.orders import FEATURE_COLUMNS, label_orders
from delayscope.operators.rollups import item_rollup, payment_rollup
from delayscope.operators.track_record import SELLER_TRACK_RECORD_SQL as TRACK_RECORD_SQL
from delayscope.operators.track_record import seller_track_record
from delayscope.operators.features import MODEL_FEATURES, select_model_features
from delayscope.plans.analytical import ANALYTICAL_TABLE_SQL, compose_sql, stored_analytical
from delayscope.sources.tables import read_raw


def run_label_orders(spark: SparkSession, root: str) -> DataFrame:
    return label_orders(read_raw(spark, root, "shop_orders"))


def run_item_rollup(spark: SparkSession, root: str) -> DataFrame:
    return item_rollup(
        read_raw(spark, root, "order_items"), read_raw(spark, root, "products"), read_raw(spark, root, "category_translation")
    )


def run_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return payment_rollup(read_raw(spark, root, "order_payments"))


def run_postcode_centroids(spark: SparkSession, root: str) -> DataFrame:
    return postcode_centroids(read_raw(spark, root, "geolocation"))


def run_approx_postcode_centroids(spark: SparkSession, root: str) -> DataFrame:
    return approx_postcode_centroids(read_raw(spark, root, "geolocation"))


def run_order_features(spark: SparkSession, root: str) -> DataFrame:
    return stored_analytical(spark, root).select("order_id", *FEATURE_COLUMNS)


def run_order_distances(spark: SparkSession, root: str) -> DataFrame:
    return stored_analytical(spark, root).select(
        "order_id", "customer_lat", "customer_lng", "seller_lat", "seller_lng", "distance_km"
    )


def run_select_model_features(spark: SparkSession, root: str) -> DataFrame:
    return select_model_features(stored_analytical(spark, root))


def run_seller_track_record(spark: SparkSession, root: str) -> DataFrame:
    """Each order's seller record as known when the order was bought."""
    return seller_track_record(stored_analytical(spark, root))


def reviewed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Analytical orders with their first review score (unreviewed left out)."""
    return attach_reviews(stored_analytical(spark, root), read_raw(spark, root, "order_reviews"), "inner")


def run_distance_band_effect(spark, root):
    return explore.distance_effect(stored_analytical(spark, root))


def run_promise_band_effect(spark, root):
    return explore.promise_effect(stored_analytical(spark, root))


def run_monthly_trend(spark, root):
    return explore.monthly_trend(stored_analytical(spark, root))


def run_state_ranking(spark, root):
    return explore.state_ranking(stored_analytical(spark, root))


def run_category_extremes(spark, root):
    return explore.category_extremes(stored_analytical(spark, root))


def run_distance_histogram_by_outcome(spark, root):
    return explore.class_histogram(stored_analytical(spark, root), "distance_km", "is_late", 60)


def run_trimmed_histograms(spark, root):
    return explore.trimmed_histograms(stored_analytical(spark, root))


def run_box_stats(spark, root):
    return explore.box_stats(stored_analytical(spark, root))


def run_order_value_outliers(spark, root):
    return explore.iqr_outliers(stored_analytical(spark, root), "total_price")


def run_correlation_matrix(spark, root):
    return explore.correlation_matrix(stored_analytical(spark, root))


def run_top_label_correlations(spark, root):
    return explore.top_correlations(stored_analytical(spark, root))


def run_review_crosstab(spark, root):
    return explore.review_crosstab(reviewed_orders(spark, root))


def run_review_impact(spark, root):
    return explore.review_impact(reviewed_orders(spark, root))


# DuckDB twins. The building blocks restate the analytical build's pieces.
LABEL_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
  CAST(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS INTEGER) AS is_late,
  date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS actual_delivery_days,
  date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS days_late
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
"""

ITEM_ROLLUP_SQL = """
WITH prod AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category,
    p.product_weight_g, p.product_length_cm * p.product_height_cm * p.product_width_cm AS vol,
    p.product_photos_qty, p.product_description_lenght
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
), it AS (
  SELECT i.*, pr.category, pr.product_weight_g, pr.vol, pr.product_photos_qty, pr.product_description_lenght,
    ROW_NUMBER() OVER (PARTITION BY i.order_id ORDER BY i.price DESC NULLS LAST, i.order_item_id) AS rn
  FROM order_items i LEFT JOIN prod pr ON i.product_id = pr.product_id
)
SELECT order_id, CAST(count(order_item_id) AS BIGINT) AS n_items,
  CAST(count(DISTINCT product_id) AS BIGINT) AS n_distinct_products, CAST(count(DISTINCT seller_id) AS BIGINT) AS n_sellers,
  CAST(COALESCE(sum(price), 0) AS DOUBLE) AS total_price, CAST(COALESCE(sum(freight_value), 0) AS DOUBLE) AS total_freight,
  max(price) AS max_item_price, CAST(COALESCE(sum(product_weight_g), 0) AS DOUBLE) AS total_weight_g,
  max(vol) AS max_volume_cm3, avg(product_photos_qty) AS avg_photos_qty, avg(product_description_lenght) AS avg_description_len,
  max(CASE WHEN rn = 1 THEN category END) AS primary_category, max(CASE WHEN rn = 1 THEN seller_id END) AS primary_seller_id
FROM it GROUP BY order_id
"""

PAYMENT_ROLLUP_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY payment_value DESC, payment_sequential) AS rn FROM order_payments)
SELECT order_id, sum(payment_value) AS total_payment_value, CAST(max(payment_installments) AS INTEGER) AS max_installments,
  CAST(count(*) AS BIGINT) AS n_payment_methods, max(CASE WHEN rn = 1 THEN payment_type END) AS payment_type
FROM r GROUP BY order_id
"""

POSTCODE_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, quantile_cont(geolocation_lat, 0.5) AS lat,
  quantile_cont(geolocation_lng, 0.5) AS lng, CAST(count(*) AS BIGINT) AS n_readings
FROM geolocation
WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  AND geolocation_lat BETWEEN -33.75 AND 5.28 AND geolocation_lng BETWEEN -73.99 AND -34.79
GROUP BY 1
"""

_A = [("analytical", ANALYTICAL_TABLE_SQL)]
ORDER_FEATURES_SQL = compose_sql(_A, "SELECT order_id, " + ", ".join(FEATURE_COLUMNS) + " FROM analytical")
ORDER_DISTANCES_SQL = compose_sql(
    _A, "SELECT order_id, customer_lat, customer_lng, seller_lat, seller_lng, distance_km FROM analytical"
)
SELECT_MODEL_FEATURES_SQL = compose_sql(
    _A, "SELECT order_id, " + ", ".join(MODEL_FEATURES) + ", is_late FROM analytical"
)

_R = _A + [
    ("fr", FIRST_REVIEW_SQL),
    ("reviewed", "SELECT a.is_late, fr.review_score FROM analytical a JOIN fr ON a.order_id = fr.order_id"),
]

DISTANCE_BAND_EFFECT_SQL = compose_sql(
    _A,
    """WITH b AS (
  SELECT CASE WHEN distance_km > 0 AND distance_km <= 50 THEN 1 WHEN distance_km > 50 AND distance_km <= 150 THEN 2
    WHEN distance_km > 150 AND distance_km <= 400 THEN 3 WHEN distance_km > 400 AND distance_km <= 800 THEN 4
    WHEN distance_km > 800 AND distance_km <= 1500 THEN 5 WHEN distance_km > 1500 AND distance_km <= 4000 THEN 6 END AS band_index,
    is_late
  FROM analytical WHERE distance_km IS NOT NULL
), g AS (
  SELECT band_index, CAST(count(*) AS BIGINT) AS orders, 100.0 * avg(is_late) AS late_rate FROM b WHERE band_index IS NOT NULL GROUP BY 1
)
SELECT CAST(band_index AS INTEGER) AS band_index,
  ['0-50', '50-150', '150-400', '400-800', '800-1500', '1500 km +'][band_index] AS band, orders, late_rate,
  (SELECT CASE WHEN arg_min(late_rate, band_index) = 0 THEN NULL ELSE arg_max(late_rate, band_index) / arg_min(late_rate, band_index) END FROM g) AS far_near_ratio
FROM g""",
)

PROMISE_BAND_EFFECT_SQL = compose_sql(
    _A,
    """WITH b AS (
  SELECT CASE WHEN estimated_delivery_days > 0 AND estimated_delivery_days <= 7 THEN 1
    WHEN estimated_delivery_days > 7 AND estimated_delivery_days <= 14 THEN 2
    WHEN estimated_delivery_days > 14 AND estimated_delivery_days <= 21 THEN 3
    WHEN estimated_delivery_days > 21 AND estimated_delivery_days <= 30 THEN 4
    WHEN estimated_delivery_days > 30 AND estimated_delivery_days <= 60 THEN 5 END AS band_index, is_late
  FROM analytical WHERE estimated_delivery_days BETWEEN 0 AND 60
)
SELECT CAST(band_index AS INTEGER) AS band_index, ['0-7', '8-14', '15-21', '22-30', '31-60'][band_index] AS band,
  CAST(count(*) AS BIGINT) AS orders, 100.0 * avg(is_late) AS late_rate
FROM b WHERE band_index IS NOT NULL GROUP BY band_index""",
)

MONTHLY_TREND_SQL = compose_sql(
    _A,
    """WITH m AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
    100.0 * avg(is_late) AS late_rate
  FROM analytical GROUP BY 1 HAVING count(*) >= 100
), e AS (
  SELECT arg_min(month, (late_rate, month)) AS best, arg_min(month, (-late_rate, month)) AS worst,
    min(late_rate) AS lo, max(late_rate) AS hi FROM m
)
SELECT month, orders, late_rate, month = best AS is_best, month = worst AS is_worst,
  CASE WHEN lo = 0 THEN NULL ELSE hi / lo END AS worst_best_ratio
FROM m, e""",
)

STATE_RANKING_SQL = compose_sql(
    _A,
    """WITH g AS (
  SELECT customer_state, CAST(count(*) AS BIGINT) AS orders, 100.0 * avg(is_late) AS late_rate, avg(distance_km) AS mean_distance_km
  FROM analytical WHERE customer_state IS NOT NULL GROUP BY 1 HAVING count(*) >= 200
)
SELECT customer_state, orders, late_rate, mean_distance_km,
  late_rate > (SELECT 100.0 * avg(is_late) FROM analytical) AS above_overall,
  CAST(row_number() OVER (ORDER BY late_rate DESC, customer_state) AS INTEGER) AS rank
FROM g""",
)

CATEGORY_EXTREMES_SQL = compose_sql(
    _A,
    """WITH g AS (
  SELECT primary_category, CAST(count(*) AS BIGINT) AS orders, 100.0 * avg(is_late) AS late_rate, avg(total_weight_g) AS mean_weight_g
  FROM analytical WHERE primary_category IS NOT NULL GROUP BY 1 HAVING count(*) >= 300
), r AS (
  SELECT *, row_number() OVER (ORDER BY late_rate DESC, primary_category) AS rw,
    row_number() OVER (ORDER BY late_rate ASC, primary_category) AS rb FROM g
)
SELECT 'worst' AS side, CAST(rw AS INTEGER) AS rank, primary_category, orders, late_rate, mean_weight_g FROM r WHERE rw <= 10
UNION ALL
SELECT 'best', CAST(rb AS INTEGER), primary_category, orders, late_rate, mean_weight_g FROM r WHERE rb <= 5""",
)

DISTANCE_HISTOGRAM_BY_OUTCOME_SQL = compose_sql(
    _A,
    """WITH d AS (SELECT is_late AS g, distance_km AS x FROM analytical WHERE distance_km IS NOT NULL),
s AS (SELECT g, count(*) AS n, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 60.0 AS w FROM d GROUP BY g),
c AS (
  SELECT d.g, CASE WHEN s.w = 0 THEN 1 ELSE least(greatest(CAST(floor((d.x - s.lo) / s.w) AS INTEGER) + 1, 1), 60) END AS bin,
    count(*) AS c
  FROM d JOIN s ON d.g = s.g GROUP BY 1, 2
), grid AS (
  SELECT s.*, b.bin FROM s, range(1, 61) b(bin) WHERE s.w > 0 OR b.bin = 1
)
SELECT CAST(grid.g AS INTEGER) AS is_late, CAST(grid.bin AS INTEGER) AS bin,
  CASE WHEN w = 0 THEN lo ELSE lo + (grid.bin - 1) * w END AS bin_lo,
  CASE WHEN w = 0 THEN hi ELSE lo + grid.bin * w END AS bin_hi,
  CAST(COALESCE(c.c, 0) AS BIGINT) AS n,
  CASE WHEN w = 0 THEN NULL ELSE COALESCE(c.c, 0) / (n * w) END AS density
FROM grid LEFT JOIN c ON grid.g = c.g AND grid.bin = c.bin""",
)

_TRIM = ["total_price", "total_freight", "total_weight_g", "distance_km", "estimated_delivery_days", "actual_delivery_days"]
TRIMMED_HISTOGRAMS_SQL = compose_sql(
    _A,
    "WITH long AS ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM analytical WHERE {m} IS NOT NULL" for m in _TRIM
    )
    + """),
s AS (
  SELECT measure, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.99) AS p99, min(value) AS lo FROM long GROUP BY 1
), s2 AS (SELECT *, (p99 - lo) / 50.0 AS w FROM s),
c AS (
  SELECT l.measure, CASE WHEN s2.w = 0 THEN 1 ELSE least(greatest(CAST(floor((l.value - s2.lo) / s2.w) AS INTEGER) + 1, 1), 50) END AS bin,
    count(*) AS c
  FROM long l JOIN s2 ON l.measure = s2.measure WHERE l.value <= s2.p99 GROUP BY 1, 2
)
SELECT s2.measure, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS bin_lo, lo + b.bin * w AS bin_hi,
  CAST(COALESCE(c.c, 0) AS BIGINT) AS n, p99, median
FROM s2 CROSS JOIN range(1, 51) b(bin) LEFT JOIN c ON c.measure = s2.measure AND c.bin = b.bin""",
)

_BOX = ["total_price", "total_freight", "total_weight_g", "distance_km"]
BOX_STATS_SQL = compose_sql(
    _A,
    "WITH long AS ("
    + " UNION ALL ".join(f"SELECT '{m}' AS measure, -1 AS cls, CAST({m} AS DOUBLE) AS value FROM analytical WHERE {m} IS NOT NULL" for m in _BOX)
    + """ UNION ALL SELECT 'estimated_delivery_days', is_late, estimated_delivery_days FROM analytical
      WHERE estimated_delivery_days BETWEEN 0 AND 60),
q AS (
  SELECT measure, cls, CAST(count(*) AS BIGINT) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1, 2
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
w AS (
  SELECT f.measure, f.cls, min(value) FILTER (WHERE value >= lf) AS lower_whisker, max(value) FILTER (WHERE value <= uf) AS upper_whisker
  FROM long l JOIN f ON l.measure = f.measure AND l.cls = f.cls GROUP BY 1, 2
), o AS (
  SELECT w.measure, w.cls, CAST(count(*) FILTER (WHERE value < lower_whisker OR value > upper_whisker) AS BIGINT) AS n_outliers
  FROM long l JOIN w ON l.measure = w.measure AND l.cls = w.cls GROUP BY 1, 2
)
SELECT f.measure, CAST(CASE WHEN f.cls >= 0 THEN f.cls END AS INTEGER) AS is_late, n, q1, median, q3, lower_whisker, upper_whisker, n_outliers
FROM f JOIN w ON f.measure = w.measure AND f.cls = w.cls JOIN o ON f.measure = o.measure AND f.cls = o.cls""",
)

ORDER_VALUE_OUTLIERS_SQL = compose_sql(
    _A,
    """WITH q AS (
  SELECT CAST(count(total_price) AS BIGINT) AS n, quantile_cont(total_price, 0.25) AS q1, quantile_cont(total_price, 0.75) AS q3,
    quantile_cont(total_price, 0.5) AS median, max(total_price) AS max FROM analytical
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT n, q1, q3, lower_fence, upper_fence,
  (SELECT CAST(count(*) AS BIGINT) FROM analytical WHERE total_price < lower_fence OR total_price > upper_fence) AS n_outliers,
  (SELECT count(*) FROM analytical WHERE total_price < lower_fence OR total_price > upper_fence) * 100.0 / n AS pct_outliers,
  median, max
FROM f""",
)

_CORR = explore.CORRELATION_COLUMNS
_corr_pairs = []
for _i, _x in enumerate(_CORR):
    for _j, _y in enumerate(_CORR):
        if _i == _j:
            _corr_pairs.append(
                f"SELECT '{_x}' AS x, '{_y}' AS y, CASE WHEN regr_count({_x}, {_x}) >= 2 AND regr_sxx({_x}, {_x}) > 0 "
                f"THEN 1.0 END AS r FROM analytical"
            )
        else:
            _a, _b = (_x, _y) if _i < _j else (_y, _x)
            _corr_pairs.append(
                f"SELECT '{_x}' AS x, '{_y}' AS y, CASE WHEN regr_sxx({_b}, {_a}) * regr_syy({_b}, {_a}) > 0 "
                f"THEN regr_sxy({_b}, {_a}) / sqrt(regr_sxx({_b}, {_a}) * regr_syy({_b}, {_a})) END AS r FROM analytical"
            )
CORRELATION_MATRIX_SQL = compose_sql(_A, "\nUNION ALL\n".join(_corr_pairs))

TOP_LABEL_CORRELATIONS_SQL = compose_sql(
    _A,
    "WITH m AS ("
    + "\nUNION ALL\n".join(p for p in _corr_pairs if p.startswith("SELECT 'is_late' AS x") and "AS y" in p and "'is_late' AS y" not in p)
    + """)
SELECT CAST(rank AS INTEGER) AS rank, feature, r FROM (
  SELECT row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, y) AS rank, y AS feature, r FROM m
) WHERE rank <= 3""",
)

REVIEW_CROSSTAB_SQL = compose_sql(
    _R,
    """WITH c AS (SELECT is_late, review_score, count(*) AS c FROM reviewed GROUP BY 1, 2),
t AS (SELECT is_late, sum(c) AS t FROM c GROUP BY 1)
SELECT CAST(t.is_late AS INTEGER) AS is_late, CAST(s.score AS INTEGER) AS review_score, CAST(COALESCE(c.c, 0) AS BIGINT) AS n,
  COALESCE(c.c, 0) * 100.0 / t.t AS pct
FROM t CROSS JOIN range(1, 6) s(score) LEFT JOIN c ON c.is_late = t.is_late AND c.review_score = s.score""",
)

REVIEW_IMPACT_SQL = compose_sql(
    _R,
    """WITH a AS (
  SELECT avg(review_score) FILTER (WHERE is_late = 0) AS mean_on_time, avg(review_score) FILTER (WHERE is_late = 1) AS mean_late,
    CASE WHEN count(*) FILTER (WHERE is_late = 0) = 0 THEN NULL ELSE
      count(*) FILTER (WHERE is_late = 0 AND review_score <= 2) * 100.0 / count(*) FILTER (WHERE is_late = 0) END AS poor_pct_on_time,
    CASE WHEN count(*) FILTER (WHERE is_late = 1) = 0 THEN NULL ELSE
      count(*) FILTER (WHERE is_late = 1 AND review_score <= 2) * 100.0 / count(*) FILTER (WHERE is_late = 1) END AS poor_pct_late
  FROM reviewed
)
SELECT mean_on_time, mean_late, mean_on_time - mean_late AS mean_gap, poor_pct_on_time, poor_pct_late,
  CASE WHEN poor_pct_on_time <> 0 THEN poor_pct_late / poor_pct_on_time END AS poor_ratio
FROM a""",
)

SELLER_TRACK_RECORD_SQL = compose_sql([("analytical", ANALYTICAL_TABLE_SQL)], TRACK_RECORD_SQL)
