"""Lookup, mart and dashboard jobs over the raw tables under a root folder.

`run_publish_scoring_lookups` writes the five scoring lookups as JSON side by
side under a new publication folder and then appends a publication record;
readers follow the newest record, so scoring jobs never read a mix of old and
new lookups and earlier publications stay untouched.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators import dashboard as dash
from delayscope.operators import lookups
from delayscope.operators.mart import BUILD_MART_SQL, MART_COLUMNS, build_mart
from delayscope.plans.analytical import ANALYTICAL_TABLE_SQL, compose_sql, stored_analytical
from delayscope.session import input_key, scratch_path
from delayscope.sources.sinks import write_json, write_table
from delayscope.sources.tables import read_raw

LOOKUP_NAMES = ["state_centroids", "route_distances", "dimension_values", "feature_defaults", "overall_stats"]

LOOKUP_SCHEMAS = {
    "state_centroids": "state string, lat double, lng double",
    "route_distances": "seller_state string, customer_state string, distance_km double, n_orders bigint",
    "dimension_values": "dimension string, value string, position int",
    "feature_defaults": "max_volume_cm3 double, avg_photos_qty double, avg_description_len double, n_payment_methods double",
    "overall_stats": (
        "late_rate double, n_orders bigint, median_distance_km double, median_total_price double, "
        "median_total_freight double, median_estimated_days double, median_weight_g double, "
        "first_purchase_date date, last_purchase_date date"
    ),
}


def compute_lookups(analytical: DataFrame) -> dict[str, DataFrame]:
    centres = lookups.state_centroids(analytical)
    return {
        "state_centroids": centres,
        "route_distances": lookups.route_distances(analytical),
        "dimension_values": lookups.dimension_values(analytical, centres),
        "feature_defaults": lookups.feature_defaults(analytical),
        "overall_stats": lookups.overall_stats(analytical),
    }


def publish_lookups(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every lookup as JSON under a fresh folder, then record it as the
    current publication; returns the manifest (lookup, n_rows)."""
    version = uuid.uuid4().hex
    target = os.path.join(root, version)
    rows = []
    for name in LOOKUP_NAMES:
        df = tables[name]
        write_json(df, os.path.join(target, name))
        rows.append((name, spark.read.schema(LOOKUP_SCHEMAS[name]).json(os.path.join(target, name)).count()))
    # The publication record is appended last: readers take the newest record,
    # so they see either the previous set or the complete new one.
    spark.createDataFrame([(version, time.time_ns())], "version string, published_ns long").coalesce(1).write.mode(
        "append"
    ).json(os.path.join(root, "_publications"))
    return spark.createDataFrame(rows, "lookup string, n_rows bigint")


def read_lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The lookups of the current publication under `root`."""
    version = (
        spark.read.schema("version string, published_ns long")
        .json(os.path.join(root, "_publications"))
        .orderBy(F.desc("published_ns"))
        .first()["version"]
    )
    return {
        name: spark.read.schema(LOOKUP_SCHEMAS[name]).json(os.path.join(root, version, name)) for name in LOOKUP_NAMES
    }


def mart_from(spark: SparkSession, root: str) -> DataFrame:
    return build_mart(stored_analytical(spark, root), read_raw(spark, root, "order_reviews"))


_MARTS: dict[tuple, DataFrame] = {}


def stored_mart(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard mart of `root`, written once for each state of its input files and
    partitioned by purchase month, so that panels read only the months they show."""
    key = input_key(spark, root)
    if key not in _MARTS:
        _MARTS[key] = run_build_dashboard_mart(spark, root)
    return _MARTS[key]


def run_state_centroids(spark, root):
    return lookups.state_centroids(stored_analytical(spark, root))


def run_route_distances(spark, root):
    return lookups.route_distances(stored_analytical(spark, root))


def run_dimension_values(spark, root):
    a = stored_analytical(spark, root)
    return lookups.dimension_values(a, lookups.state_centroids(a))


def run_feature_defaults(spark, root):
    return lookups.feature_defaults(stored_analytical(spark, root))


def run_overall_stats(spark, root):
    return lookups.overall_stats(stored_analytical(spark, root))


def run_publish_scoring_lookups(spark, root, out_dir: str | None = None):
    """Compute the five lookups from the analytical table and publish them."""
    target = out_dir or scratch_path(spark, "scoring_lookups")
    return publish_lookups(spark, compute_lookups(stored_analytical(spark, root)), target)


def run_build_dashboard_mart(spark, root, out_path: str | None = None):
    """Build the mart, write it as Snappy Parquet partitioned by purchase month,
    and return the written mart."""
    path = out_path or scratch_path(spark, f"dashboard_mart_{uuid.uuid4().hex[:8]}")
    mart = mart_from(spark, root)
    write_table(mart, path, partition_by=["purchase_month"])
    return spark.read.schema(mart.schema).parquet(path).select(*MART_COLUMNS)


def run_dashboard_filter(spark, root, filters: dash.MartFilter | None = None):
    return dash.filter_mart(stored_mart(spark, root), filters)


def run_dashboard_kpis(spark, root, filters: dash.MartFilter | None = None):
    mart = stored_mart(spark, root)
    return dash.kpis(dash.filter_mart(mart, filters), mart)


def run_dashboard_monthly_panel(spark, root, filters: dash.MartFilter | None = None):
    return dash.monthly_panel(dash.filter_mart(stored_mart(spark, root), filters))


def run_dashboard_state_panel(spark, root, filters: dash.MartFilter | None = None):
    a = stored_analytical(spark, root)
    return dash.state_panel(dash.filter_mart(stored_mart(spark, root), filters), lookups.state_centroids(a))


def run_dashboard_category_panel(spark, root, filters: dash.MartFilter | None = None):
    return dash.category_panel(dash.filter_mart(stored_mart(spark, root), filters))


def run_dashboard_band_panel(spark, root, filters: dash.MartFilter | None = None):
    return dash.band_panel(dash.filter_mart(stored_mart(spark, root), filters))


def run_dashboard_review_panel(spark, root, filters: dash.MartFilter | None = None):
    return dash.review_panel(dash.filter_mart(stored_mart(spark, root), filters))


def run_dashboard_request(spark, root, filters: dash.MartFilter | None = None):
    """Every panel of one dashboard request, as (panel, payload JSON) rows."""
    a = stored_analytical(spark, root)
    return dash.dashboard_summary(dash.dashboard(stored_mart(spark, root), lookups.state_centroids(a), filters))


#: A request for two states' card payments within a year, and one for months before the first
#: purchase, which is answered with the whole mart.
REQUESTS = {
    "filtered": dash.MartFilter("2017-11", "2018-10", states=("SP", "RJ"), payments=("credit_card",)),
    "fallback": dash.MartFilter("2016-01", "2016-12", states=("SP", "RJ"), payments=("credit_card",)),
}


def run_dashboard_request_filtered(spark: SparkSession, root: str, requests: dict[str, dash.MartFilter] | None = None) -> DataFrame:
    """The measures of all panels for each named request: (request, panel, item, measure, value)."""
    mart, centres = stored_mart(spark, root), lookups.state_centroids(stored_analytical(spark, root))
    answers = [
        dash.panel_measures(dash.dashboard(mart, centres, filters)).select(F.lit(name).alias("request"), "*")
        for name, filters in (requests or REQUESTS).items()
    ]
    return reduce(DataFrame.unionAll, answers)


_BASE = [("analytical", ANALYTICAL_TABLE_SQL)]
_MART = _BASE + [("mart", BUILD_MART_SQL)]
_VIEW = _MART + [("view", "SELECT *, false AS fell_back FROM mart")]
_CENTRES = [("centres", lookups.STATE_CENTROIDS_SQL)]

STATE_CENTROIDS_SQL = compose_sql(_BASE, lookups.STATE_CENTROIDS_SQL)
ROUTE_DISTANCES_SQL = compose_sql(_BASE, lookups.ROUTE_DISTANCES_SQL)
DIMENSION_VALUES_SQL = compose_sql(_BASE, lookups.DIMENSION_VALUES_SQL)
FEATURE_DEFAULTS_SQL = compose_sql(_BASE, lookups.FEATURE_DEFAULTS_SQL)
OVERALL_STATS_SQL = compose_sql(_BASE, lookups.OVERALL_STATS_SQL)
BUILD_DASHBOARD_MART_SQL = compose_sql(_MART, "SELECT * FROM mart")
DASHBOARD_FILTER_SQL = compose_sql(_VIEW, "SELECT * FROM view")
DASHBOARD_KPIS_SQL = compose_sql(_VIEW, dash.KPIS_SQL)
DASHBOARD_MONTHLY_PANEL_SQL = compose_sql(_VIEW, dash.MONTHLY_PANEL_SQL)
DASHBOARD_STATE_PANEL_SQL = compose_sql(_VIEW + _CENTRES, dash.STATE_PANEL_SQL)
DASHBOARD_CATEGORY_PANEL_SQL = compose_sql(_VIEW, dash.CATEGORY_PANEL_SQL)
DASHBOARD_BAND_PANEL_SQL = compose_sql(_VIEW, dash.BAND_PANEL_SQL)
DASHBOARD_REVIEW_PANEL_SQL = compose_sql(_VIEW, dash.REVIEW_PANEL_SQL)
