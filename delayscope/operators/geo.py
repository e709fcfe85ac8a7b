"""GPS readings to postcode centres, and seller-to-customer distances.

A few postcode prefixes hold a large share of all readings, so the exact centre
uses the bracketed exact-quantile kernel rather than one in-memory sort per
prefix; `approx_postcode_centroids` trades a bounded rank error for a single
sketch pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.columns import COUNTRY_BOX, great_circle_km, within_box
from delayscope.functions.quantiles import multi_column_quantiles


def in_country_readings(geo: DataFrame, box: dict | None = None) -> DataFrame:
    """Readings with both coordinates inside the inclusive country box."""
    return geo.where(within_box("geolocation_lat", "geolocation_lng", box or COUNTRY_BOX)).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )


def postcode_centroids(geo: DataFrame, box: dict | None = None) -> DataFrame:
    """One centre per prefix: independent exact medians of latitude and longitude
    over in-box readings, repeated readings counted each time."""
    kept = in_country_readings(geo, box)
    # Latitude and longitude share one two-pass quantile plan keyed by (prefix, measure).
    med = multi_column_quantiles(kept, ["lat", "lng"], [0.5], ["m"], ["zip_code_prefix"])
    return med.groupBy("zip_code_prefix").agg(
        F.max(F.when(F.col("measure") == "lat", F.col("m"))).alias("lat"),
        F.max(F.when(F.col("measure") == "lng", F.col("m"))).alias("lng"),
        F.max("n").cast("long").alias("n_readings"),
    )


def approx_postcode_centroids(geo: DataFrame, box: dict | None = None, accuracy: int = 10_000) -> DataFrame:
    """Postcode centres from one sketch pass: medians within 1/accuracy of rank."""
    kept = in_country_readings(geo, box)
    return kept.groupBy("zip_code_prefix").agg(
        F.percentile_approx("lat", 0.5, accuracy).alias("lat"),
        F.percentile_approx("lng", 0.5, accuracy).alias("lng"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def attach_centre(df: DataFrame, centroids: DataFrame, side: str) -> DataFrame:
    """The centre of each row's `<side>_zip_code_prefix`, as `<side>_lat` and `<side>_lng`;
    nulls where there is none."""
    c = centroids.select(F.col("zip_code_prefix").alias("_z"), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
    return df.join(c, F.col(f"{side}_zip_code_prefix") == F.col("_z"), "left").drop("_z")


def attach_distance(df: DataFrame) -> DataFrame:
    """`distance_km`, the great-circle distance from the seller's to the customer's centre."""
    return df.withColumn("distance_km", great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"))
