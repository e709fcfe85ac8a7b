"""Boundary jobs over the stored `state_boundaries` table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators import boundaries as bd
from delayscope.session import ensure_checkpointing, scratch_path
from delayscope.sources.tables import read_boundaries_table, read_geojson


def run_read_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return bd.read_boundaries(read_boundaries_table(spark, root))


def load_boundary_file(spark: SparkSession, path: str) -> DataFrame:
    """The features of a published GeoJSON file, numbered from 1 in file order."""
    features = bd.read_boundaries(read_geojson(spark, path))
    return features.select((F.col("feature_no") + 1).cast("int").alias("position"), "code", "name", "type", "coords", "n_points")


def run_simplify_state_boundaries(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Simplify every ring, write one compact GeoJSON feature per line under
    `out_dir`, report the vertex counts next to it, and return the features."""
    before = bd.read_boundaries(read_boundaries_table(spark, root))
    ensure_checkpointing(spark)
    after = bd.simplify_boundaries(before).checkpoint()
    target = out_dir or scratch_path(spark, f"boundaries_{uuid.uuid4().hex[:8]}")
    bd.write_boundaries(after, os.path.join(target, "features"))
    bd.boundary_stats(before, after).write.json(os.path.join(target, "stats"))
    return after.select("code", "name", "type", "coords")


def run_boundary_stats(spark: SparkSession, root: str) -> DataFrame:
    before = bd.read_boundaries(read_boundaries_table(spark, root))
    return bd.boundary_stats(before, bd.simplify_boundaries(before))


READ_BOUNDARIES_SQL = (
    "WITH b AS (SELECT feature_no, properties AS p, geometry.type AS type, geometry.coordinates AS txt FROM state_boundaries),\n"
    + "c AS (SELECT *, COALESCE("
    + ", ".join(f"CASE WHEN length(p['{k}']) = 2 THEN upper(p['{k}']) END" for k in bd.CODE_KEYS)
    + ") AS code FROM b),\n"
    + """d AS (SELECT *, CASE WHEN type = 'Polygon' THEN [json_transform(txt, '"DOUBLE[][][]"')]
  WHEN type = 'MultiPolygon' THEN json_transform(txt, '"DOUBLE[][][][]"') END AS c0 FROM c)
SELECT CAST(feature_no AS BIGINT) AS feature_no, code, COALESCE("""
    + ", ".join(f"CASE WHEN p['{k}'] <> '' THEN p['{k}'] END" for k in bd.NAME_KEYS)
    + """, code) AS name, type,
  CASE WHEN len(flatten(flatten(c0))) > 0 THEN c0 END AS coords,
  CASE WHEN len(flatten(flatten(c0))) > 0 THEN CAST(len(flatten(flatten(c0))) AS INTEGER) END AS n_points
FROM d"""
)
