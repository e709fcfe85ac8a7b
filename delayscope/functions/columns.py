"""Scalar column expressions: durations, geography, bands, flags and safe maths.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and propagate nulls the way the operators expect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MICROS_PER_DAY = 86_400_000_000.0

# The country box used to reject stray GPS readings (inclusive bounds, degrees).
COUNTRY_BOX = {"lat_min": -33.75, "lat_max": 5.28, "lng_min": -73.99, "lng_max": -34.79}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fractional_days(end: str | Column, start: str | Column) -> Column:
    """Signed (end - start) in days with fractions, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_DAY)


def great_circle_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km; any null coordinate gives null (never a large number)."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lng2)) - F.radians(col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push `a` a hair above 1; clamp without turning null into 1.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def within_box(lat: str | Column, lng: str | Column, box: dict | None = None) -> Column:
    """Inclusive bounding-box test; a null coordinate fails."""
    b = box or COUNTRY_BOX
    return (
        col(lat).isNotNull()
        & col(lng).isNotNull()
        & col(lat).between(b["lat_min"], b["lat_max"])
        & col(lng).between(b["lng_min"], b["lng_max"])
    )


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise, including when it is null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when the divisor is zero or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def band_index(value: str | Column, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed band (edges[i-1], edges[i]] holding the
    value; null at or below the first edge, above the last, or for null input."""
    v = col(value)
    expr = None
    for i in range(1, len(edges)):
        cond = (v > F.lit(float(edges[i - 1]))) & (v <= F.lit(float(edges[i])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def band_label(index: str | Column, labels: Sequence[str]) -> Column:
    """The label of a 1-based band index."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), col(index))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a DATE (time-zone free)."""
    return F.trunc(F.to_date(col(ts)), "month")


def year_month(d: str | Column) -> Column:
    """'YYYY-MM' text of a date or timestamp."""
    return F.date_format(col(d), "yyyy-MM")


def pct(n: Column, d: Column) -> Column:
    """100 * n / d as a double, null on a zero divisor."""
    return F.try_divide(n.cast("double") * F.lit(100.0), d.cast("double"))


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small fixed table (labels, grids) built on the driver."""
    return spark.createDataFrame(rows, schema)


def join_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a one-row result (a global aggregate) to every row of `left`: a
    broadcast hash join on a constant key, so nothing is shuffled."""
    return (
        left.withColumn("_one", F.lit(1))
        .join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
    )
