"""Request-scoring jobs over the stored tables: validation, route distances,
model features and rule-based reasons, all driven by lookups computed from the
analytical table of the same root."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators import lookups, scoring
from delayscope.operators.lookups import FEATURE_DEFAULTS_SQL as _FD
from delayscope.operators.lookups import ROUTE_DISTANCES_SQL as _RD
from delayscope.operators.lookups import STATE_CENTROIDS_SQL as _SC
from delayscope.plans.analytical import ANALYTICAL_TABLE_SQL as _AT
from delayscope.plans.analytical import compose_sql as _compose
from delayscope.plans.analytical import stored_analytical
from delayscope.session import ensure_checkpointing, input_key, scratch_path
from delayscope.sources.sinks import write_report
from delayscope.sources.tables import read_requests


_LOOKUPS: dict[tuple, dict[str, DataFrame]] = {}


def scoring_lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three lookups scoring needs (state centres, route distances, feature
    defaults), computed once per application from the stored analytical table
    and kept as reliable checkpoints: each is small (one row per state, per
    state pair, or one row), and every scoring step joins against the same copy."""
    key = input_key(spark, root)
    if key not in _LOOKUPS:
        ensure_checkpointing(spark)
        a = stored_analytical(spark, root)
        _LOOKUPS[key] = {
            "state_centroids": lookups.state_centroids(a).checkpoint(),
            "route_distances": lookups.route_distances(a).checkpoint(),
            "feature_defaults": lookups.feature_defaults(a).checkpoint(),
        }
    return _LOOKUPS[key]


def validated(spark: SparkSession, root: str, lk: dict[str, DataFrame] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Validation of the stored request table, materialised once as a reliable
    checkpoint: the accepted and the rejected rows both come from this stored
    pass, and filters on `valid` never re-expand the validation expressions."""
    lk = lk or scoring_lookups(spark, root)
    ensure_checkpointing(spark)
    return scoring.validate_requests(read_requests(spark, root), lk["state_centroids"], keep=keep).checkpoint()


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("valid"))


def run_validate_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the stored request table. Rejected rows are written as CSV with upload,
    line and failing field, and in `_failed_uploads` beside them the names of uploads
    without a valid row; it is an error if no upload has one."""
    checked = validated(spark, root)
    target = out_dir or scratch_path(spark, f"rejected_{uuid.uuid4().hex}")
    rejected = checked.where(~F.col("valid")).select("upload_id", "line_no", "error_field")
    write_report(rejected, target, single_file=False)
    per_upload = checked.groupBy("upload_id").agg(F.count_if("valid").alias("valid"))
    scoring.fail_empty_uploads(per_upload, os.path.join(target, "_failed_uploads"))
    return checked


def run_resolve_route_distance(spark: SparkSession, root: str) -> DataFrame:
    lk = scoring_lookups(spark, root)
    v = valid_rows(validated(spark, root, lk))
    return scoring.resolve_distance(v, lk["route_distances"], lk["state_centroids"]).select(
        "upload_id", "line_no", "distance_km", "source"
    )


def run_request_features(spark: SparkSession, root: str) -> DataFrame:
    lk = scoring_lookups(spark, root)
    v = valid_rows(validated(spark, root, lk))
    return scoring.request_features(v, lk["route_distances"], lk["state_centroids"], lk["feature_defaults"])


def run_risk_reasons(spark: SparkSession, root: str) -> DataFrame:
    lk = scoring_lookups(spark, root)
    v = valid_rows(validated(spark, root, lk))
    return scoring.risk_reasons(scoring.resolve_distance(v, lk["route_distances"], lk["state_centroids"]))


# DuckDB twins over the stored tables (known states: the state-centre lookup).
_NUM = ["promised_days", "order_value", "freight_value", "weight_grams", "item_count", "seller_count", "installments"]
_INT = {"promised_days", "item_count", "seller_count", "installments"}
_RANGES = {
    "promised_days": "v_promised_days BETWEEN 1 AND 90",
    "order_value": "v_order_value > 0 AND v_order_value <= 50000",
    "freight_value": "v_freight_value BETWEEN 0 AND 2000",
    "weight_grams": "v_weight_grams > 0 AND v_weight_grams <= 100000",
    "item_count": "v_item_count BETWEEN 1 AND 50",
    "seller_count": "v_seller_count BETWEEN 1 AND 10",
    "installments": "v_installments BETWEEN 1 AND 24",
}
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_checks_sql = ["WHEN ks1 IS NULL THEN 'seller_state'", "WHEN ks2 IS NULL THEN 'customer_state'"]
_checks_sql += [f"WHEN v_{f} IS NULL THEN '{f}'" for f in _NUM + ["purchase_date"]]
_checks_sql += [f"WHEN NOT ({_RANGES[f]}) THEN '{f}'" for f in _NUM]

CHECKED_REQUESTS_SQL = (
    "WITH r AS (SELECT q.*, upper("
    + _TRIM.format(c="q.seller_state")
    + ") AS ss, upper("
    + _TRIM.format(c="q.customer_state")
    + ") AS cs, "
    + ", ".join(_TRIM.format(c=f"q.{f}") + f" AS t_{f}" for f in _NUM + ["purchase_date"])
    + " FROM score_requests q),\n"
    + "k AS (SELECT r.*, c1.state AS ks1, c2.state AS ks2 FROM r LEFT JOIN centres c1 ON r.ss = c1.state LEFT JOIN centres c2 ON r.cs = c2.state),\n"
    + "d AS (SELECT k.*, "
    + ", ".join(
        f"CASE WHEN regexp_full_match(t_{f}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(t_{f} AS DOUBLE) END AS d_{f}"
        for f in _NUM
    )
    + " FROM k),\n"
    + "v AS (SELECT d.*, "
    + ", ".join(
        (f"CASE WHEN isfinite(d_{f}) THEN trunc(d_{f}) END AS v_{f}" if f in _INT else f"CASE WHEN isfinite(d_{f}) THEN d_{f} END AS v_{f}")
        for f in _NUM
    )
    + ", CAST(try_strptime(t_purchase_date, '%Y-%m-%d') AS DATE) AS v_purchase_date FROM d),\n"
    + "e AS (SELECT v.*, CASE "
    + " ".join(_checks_sql)
    + " END AS error_field FROM v)\n"
    + """SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, error_field IS NULL AS valid, error_field,
  CASE WHEN error_field IS NULL THEN ss END AS seller_state, CASE WHEN error_field IS NULL THEN cs END AS customer_state,
  CASE WHEN error_field IS NULL THEN CAST(v_promised_days AS INTEGER) END AS promised_days,
  CASE WHEN error_field IS NULL THEN NULLIF(regexp_replace(category, '^\\s+|\\s+$', '', 'g'), '') END AS category,
  CASE WHEN error_field IS NULL THEN v_order_value END AS order_value,
  CASE WHEN error_field IS NULL THEN v_freight_value END AS freight_value,
  CASE WHEN error_field IS NULL THEN v_weight_grams END AS weight_grams,
  CASE WHEN error_field IS NULL THEN CAST(v_item_count AS INTEGER) END AS item_count,
  CASE WHEN error_field IS NULL THEN CAST(v_seller_count AS INTEGER) END AS seller_count,
  CASE WHEN error_field IS NULL THEN NULLIF(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g'), '') END AS payment_type,
  CASE WHEN error_field IS NULL THEN CAST(v_installments AS INTEGER) END AS installments,
  CASE WHEN error_field IS NULL THEN v_purchase_date END AS purchase_date,
  order_id, reference, notes
FROM e"""
)


REQUEST_CTES = [
    ("analytical", _AT),
    ("centres", _SC),
    ("routes", _RD),
    ("defaults", _FD),
    ("checked", CHECKED_REQUESTS_SQL),
    (
        "dist",
        """SELECT c.*, s.lat AS seller_lat, s.lng AS seller_lng, u.lat AS customer_lat, u.lng AS customer_lng, rt.distance_km AS route_km,
  pow(sin((radians(u.lat) - radians(s.lat)) / 2), 2) + cos(radians(s.lat)) * cos(radians(u.lat)) * pow(sin((radians(u.lng) - radians(s.lng)) / 2), 2) AS hav
FROM checked c LEFT JOIN routes rt ON c.seller_state = rt.seller_state AND c.customer_state = rt.customer_state
LEFT JOIN centres s ON c.seller_state = s.state LEFT JOIN centres u ON c.customer_state = u.state WHERE c.valid""",
    ),
    (
        "resolved",
        """SELECT *, COALESCE(route_km, 2 * 6371.0 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END))) AS distance_km,
  CASE WHEN route_km IS NOT NULL THEN 'route' ELSE 'centres' END AS source FROM dist""",
    ),
]

VALIDATE_REQUESTS_SQL = _compose(REQUEST_CTES[:2] + [("checked", CHECKED_REQUESTS_SQL)], "SELECT * EXCLUDE (order_id, reference, notes) FROM checked")

RESOLVE_ROUTE_DISTANCE_SQL = _compose(REQUEST_CTES, "SELECT upload_id, line_no, distance_km, source FROM resolved")

REQUEST_FEATURES_SQL = _compose(
    REQUEST_CTES,
    """SELECT upload_id, line_no, CAST(promised_days AS DOUBLE) AS estimated_delivery_days, distance_km,
  customer_lat, customer_lng, seller_lat, seller_lng,
  CAST(CASE WHEN seller_state = customer_state THEN 1 ELSE 0 END AS INTEGER) AS same_state,
  CAST(CASE WHEN seller_state = 'SP' THEN 1 ELSE 0 END AS INTEGER) AS is_sao_paulo_seller,
  order_value AS total_price, freight_value AS total_freight, freight_value / greatest(order_value, 0.01) AS freight_ratio,
  order_value / item_count AS price_per_item, freight_value / greatest(weight_grams, 1.0) * 1000 AS freight_per_kg,
  order_value + freight_value AS total_payment_value, installments AS max_installments,
  (SELECT n_payment_methods FROM defaults) AS n_payment_methods, item_count AS n_items, item_count AS n_distinct_products,
  seller_count AS n_sellers, CAST(CASE WHEN seller_count > 1 THEN 1 ELSE 0 END AS INTEGER) AS multi_seller_order,
  weight_grams AS total_weight_g, (SELECT max_volume_cm3 FROM defaults) AS max_volume_cm3, weight_grams / item_count AS weight_per_item_g,
  (SELECT avg_photos_qty FROM defaults) AS avg_photos_qty, (SELECT avg_description_len FROM defaults) AS avg_description_len,
  CAST(month(purchase_date) AS INTEGER) AS purchase_month, CAST(isodow(purchase_date) - 1 AS INTEGER) AS purchase_day_of_week,
  15 AS purchase_hour, CAST(weekofyear(purchase_date) AS INTEGER) AS purchase_week_of_year,
  CAST(CASE WHEN isodow(purchase_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS purchase_is_weekend,
  customer_state, seller_state, category AS primary_category, payment_type
FROM resolved""",
)

RISK_REASONS_SQL = _compose(
    REQUEST_CTES,
    """SELECT upload_id, line_no, 1 AS position, 'promise' AS factor,
  CASE WHEN promised_days <= 7 THEN 'high' WHEN promised_days <= 14 THEN 'medium' ELSE 'low' END AS level FROM resolved
UNION ALL SELECT upload_id, line_no, 2, 'distance',
  CASE WHEN distance_km > 1500 THEN 'high' WHEN distance_km > 400 THEN 'medium' ELSE 'low' END FROM resolved
UNION ALL SELECT upload_id, line_no, 3, 'route', CASE WHEN seller_state = customer_state THEN 'low' ELSE 'medium' END FROM resolved
UNION ALL SELECT upload_id, line_no, 4, 'season', CASE WHEN month(purchase_date) = 11 THEN 'high' ELSE 'medium' END
  FROM resolved WHERE month(purchase_date) IN (11, 2, 3)""",
)
