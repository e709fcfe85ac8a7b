"""Audit jobs over the raw tables stored under a root folder.

`run_audit_raw_tables` also writes the inventory and missing-value reports as
headed CSV files; the other jobs return their result lazily.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from delayscope.operators import audit
from delayscope.plans.analytical import population_funnel, stored_analytical, with_analytical
from delayscope.session import scratch_path
from delayscope.sources.sinks import write_report
from delayscope.sources.tables import read_all_raw, read_raw


def run_audit_raw_tables(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Inventory of the nine raw tables; writes `table_inventory.csv` (largest
    first) and `missing_values.csv` under `report_dir`."""
    tables = read_all_raw(spark, root)
    out = report_dir or scratch_path(spark, f"audit_reports_{uuid.uuid4().hex[:8]}")
    # One whole-row grouping per table feeds both reports; the profiles are one
    # row per table, so they are brought back once and reused.
    profiles = audit.table_profiles(tables)
    stored = spark.createDataFrame(profiles.collect(), profiles.schema)
    inventory = audit.inventory_from_profiles(stored)
    write_report(inventory, os.path.join(out, "table_inventory"))
    write_report(audit.missing_from_profiles(stored), os.path.join(out, "missing_values"))
    return inventory


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.column_profile(read_all_raw(spark, root))


def run_missing_values(spark: SparkSession, root: str) -> DataFrame:
    return audit.missing_values(read_all_raw(spark, root))


def run_order_status_shares(spark: SparkSession, root: str) -> DataFrame:
    return audit.order_status_shares(read_raw(spark, root, "shop_orders"))


def run_purchase_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.time_coverage(read_raw(spark, root, "shop_orders"))


def run_foreign_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.foreign_key_coverage(read_all_raw(spark, root))


def run_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return audit.key_uniqueness(read_all_raw(spark, root))


def run_orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    return audit.orders_without_items(read_raw(spark, root, "shop_orders"), read_raw(spark, root, "order_items"))


def run_population_funnel(spark: SparkSession, root: str) -> DataFrame:
    return population_funnel(read_all_raw(spark, root))


def run_class_balance(spark: SparkSession, root: str) -> DataFrame:
    return audit.class_balance(stored_analytical(spark, root))


def run_lateness_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.lateness_summary(stored_analytical(spark, root))


def run_geo_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.geo_coverage(read_raw(spark, root, "geolocation"), stored_analytical(spark, root))


CLASS_BALANCE_SQL = with_analytical(audit.CLASS_BALANCE_SQL)
LATENESS_SUMMARY_SQL = with_analytical(audit.LATENESS_SUMMARY_SQL)
GEO_COVERAGE_SQL = with_analytical(audit.GEO_COVERAGE_SQL)
