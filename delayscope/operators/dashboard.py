"""Dashboard panels over the mart: filter with fallback, headline numbers, and
monthly, state, category, band and review panels.

When the mart is read from Parquet partitioned by purchase month, the month
range of a filter prunes partitions at the scan; the other filters push down as
`IN` predicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.functions.columns import band_index, band_label, join_one_row, year_month
from delayscope.functions.quantiles import exact_quantiles

DISTANCE_EDGES = [0, 50, 150, 400, 800, 1500, 5000]
DISTANCE_LABELS = ["0-50", "50-150", "150-400", "400-800", "800-1500", "1500+"]
PROMISE_EDGES = [0, 7, 14, 21, 30, 60]
PROMISE_LABELS = ["0-7", "8-14", "15-21", "22-30", "31-60"]


@dataclass
class MartFilter:
    """Optional dashboard filters; absent or empty means no filter."""

    month_from: str | None = None
    month_to: str | None = None
    states: Sequence[str] = field(default_factory=list)
    categories: Sequence[str] = field(default_factory=list)
    payments: Sequence[str] = field(default_factory=list)

    def condition(self) -> Column | None:
        conds = []
        if self.month_from:
            conds.append(F.col("purchase_month") >= F.to_date(F.lit(self.month_from + "-01")))
        if self.month_to:
            conds.append(F.col("purchase_month") <= F.to_date(F.lit(self.month_to + "-01")))
        if self.states:
            conds.append(F.col("customer_state").isin(list(self.states)))
        if self.categories:
            conds.append(F.col("primary_category").isin(list(self.categories)))
        if self.payments:
            conds.append(F.col("payment_type").isin(list(self.payments)))
        if not conds:
            return None
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return out


def filter_mart(mart: DataFrame, filters: MartFilter | None = None) -> DataFrame:
    """Matching mart rows with `fell_back` false, or every row with `fell_back`
    true when nothing matches. The emptiness probe reads at most one row."""
    cond = (filters or MartFilter()).condition()
    if cond is None:
        return mart.withColumn("fell_back", F.lit(False))
    view = mart.where(cond)
    if view.isEmpty():
        return mart.withColumn("fell_back", F.lit(True))
    return view.withColumn("fell_back", F.lit(False))


def rate_expr(label: str = "is_late") -> Column:
    return F.avg(F.col(label).cast("double")) * F.lit(100.0)


def kpis(view: DataFrame, mart: DataFrame) -> DataFrame:
    """Orders, share of all, late rate, late orders, revenue (no freight), revenue
    on late orders and its percent, median distance and delivery days, and the
    gap to the whole mart's late rate."""
    base = mart.agg(F.count(F.lit(1)).alias("_all"), rate_expr().alias("_base_rate"))
    v = view.agg(
        F.count(F.lit(1)).alias("orders"),
        rate_expr().alias("_rate"),
        F.sum("is_late").cast("long").alias("late_orders"),
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("_rev"),
        F.coalesce(F.sum(F.when(F.col("is_late") == 1, F.col("total_price"))), F.lit(0.0)).alias("_risk"),
        F.first("fell_back").alias("fell_back"),
    )
    meds = exact_quantiles(view, "distance_km", [0.5], names=["_md"])
    days = exact_quantiles(view, "actual_delivery_days", [0.5], names=["_mdd"])
    j = join_one_row(v, base)
    j = j.withColumn("_one", F.lit(1))
    j = j.join(F.broadcast(meds.withColumn("_one", F.lit(1))), "_one", "left")
    j = j.join(F.broadcast(days.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")
    return j.select(
        F.col("orders").cast("long"),
        F.round(F.try_divide(F.col("orders") * 100.0, F.col("_all").cast("double")), 1).alias("share_of_all"),
        F.round("_rate", 2).alias("late_rate"),
        "late_orders",
        F.round("_rev", 2).alias("revenue"),
        F.round("_risk", 2).alias("revenue_at_risk"),
        F.when(F.col("_rev") == 0, F.lit(0.0)).otherwise(F.round(F.col("_risk") * 100.0 / F.col("_rev"), 1)).alias(
            "revenue_at_risk_pct"
        ),
        F.round("_md", 0).alias("median_distance"),
        F.round("_mdd", 1).alias("median_delivery_days"),
        F.round(F.col("_rate") - F.col("_base_rate"), 2).alias("gap_to_base"),
        "fell_back",
    )


def monthly_panel(view: DataFrame, min_orders: int = 30) -> DataFrame:
    """Orders and late rate (2 dp) per 'YYYY-MM' month with enough orders."""
    return (
        view.groupBy("purchase_month")
        .agg(F.count(F.lit(1)).alias("orders"), rate_expr().alias("_r"))
        .where(F.col("orders") >= min_orders)
        .orderBy("purchase_month")
        .select(year_month("purchase_month").alias("month"), F.col("orders").cast("long"), F.round("_r", 2).alias("late_rate"))
    )


def state_panel(view: DataFrame, centroids: DataFrame, names: DataFrame | None = None, min_orders: int = 10) -> DataFrame:
    """Per customer state with enough orders and a centre: orders, late rate,
    revenue, median distance and coordinates, numbered by rounded late rate
    (descending) then code."""
    g = (
        view.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), rate_expr().alias("_r"), F.sum("total_price").alias("_rev"))
        .where(F.col("orders") >= min_orders)
    )
    med = exact_quantiles(view, "distance_km", [0.5], ["customer_state"], ["_md"])
    cent = centroids.select(F.col("state").alias("customer_state"), "lat", "lng")
    j = g.join(cent, "customer_state", "inner").join(med, "customer_state", "left")
    if names is not None:
        nm = names.select(F.col("code").alias("customer_state"), F.col("name").alias("_name"))
        j = j.join(nm, "customer_state", "left")
    else:
        j = j.withColumn("_name", F.lit(None).cast("string"))
    rounded = F.round("_r", 2)
    # States are a few dozen rows here, so a single ordered window is cheap.
    w = Window.orderBy(rounded.desc(), F.col("customer_state"))
    return j.select(
        F.col("customer_state").alias("code"),
        F.coalesce("_name", "customer_state").alias("name"),
        "lat",
        "lng",
        F.col("orders").cast("long"),
        rounded.alias("late_rate"),
        F.round("_rev", 2).alias("revenue"),
        F.round("_md", 0).alias("median_distance"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def category_panel(view: DataFrame, k: int = 12, min_orders: int = 40) -> DataFrame:
    """The `k` categories with the highest unrounded late rate among those with
    at least `min_orders` orders (ties by name)."""
    g = (
        view.where(F.col("primary_category").isNotNull())
        .groupBy("primary_category")
        .agg(F.count(F.lit(1)).alias("orders"), rate_expr().alias("_r"))
        .where(F.col("orders") >= min_orders)
    )
    top = g.orderBy(F.desc("_r"), F.asc("primary_category")).limit(k)
    w = Window.orderBy(F.desc("_r"), F.asc("primary_category"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        F.col("primary_category").alias("category"),
        F.col("orders").cast("long"),
        F.round("_r", 2).alias("late_rate"),
    )


def band_rates(view: DataFrame, column: str, edges, labels, dimension: str) -> DataFrame:
    """Orders and late rate (2 dp) per non-empty right-closed band of `column`."""
    b = view.where(F.col(column).isNotNull()).select(band_index(column, edges).alias("band_index"), "is_late")
    return (
        b.where(F.col("band_index").isNotNull())
        .groupBy("band_index")
        .agg(F.count(F.lit(1)).alias("orders"), rate_expr().alias("_r"))
        .select(
            F.lit(dimension).alias("dimension"),
            F.col("band_index").cast("int"),
            band_label("band_index", labels).alias("band"),
            F.col("orders").cast("long"),
            F.round("_r", 2).alias("late_rate"),
        )
    )


def band_panel(view: DataFrame) -> DataFrame:
    """Distance bands (edges to 5000 km) and promise bands (edges to 60 days)."""
    return band_rates(view, "distance_km", DISTANCE_EDGES, DISTANCE_LABELS, "distance").unionByName(
        band_rates(view, "estimated_delivery_days", PROMISE_EDGES, PROMISE_LABELS, "promise")
    )


def review_panel(view: DataFrame, min_reviewed: int = 50, poor_max: int = 2) -> DataFrame:
    """Star-score shares per outcome, mean scores and poor-score shares; empty
    unless more than `min_reviewed` view rows carry a review score."""
    r = view.where(F.col("review_score").isNotNull())
    per = r.groupBy("review_score").agg(
        F.count_if(F.col("is_late") == 0).alias("_n0"), F.count_if(F.col("is_late") == 1).alias("_n1")
    )
    tot = r.agg(
        F.count(F.lit(1)).alias("_reviewed"),
        F.count_if(F.col("is_late") == 0).alias("_t0"),
        F.count_if(F.col("is_late") == 1).alias("_t1"),
        F.avg(F.when(F.col("is_late") == 0, F.col("review_score"))).alias("_a0"),
        F.avg(F.when(F.col("is_late") == 1, F.col("review_score"))).alias("_a1"),
        F.count_if((F.col("is_late") == 0) & (F.col("review_score") <= poor_max)).alias("_p0"),
        F.count_if((F.col("is_late") == 1) & (F.col("review_score") <= poor_max)).alias("_p1"),
    )
    j = join_one_row(per, tot).where(F.col("_reviewed") > min_reviewed)
    poor0 = F.coalesce(F.round(F.try_divide(F.col("_p0") * 100.0, F.col("_t0").cast("double")), 1), F.lit(0.0))
    poor1 = F.coalesce(F.round(F.try_divide(F.col("_p1") * 100.0, F.col("_t1").cast("double")), 1), F.lit(0.0))
    return j.select(
        F.col("review_score").cast("int").alias("score"),
        F.coalesce(F.round(F.try_divide(F.col("_n0") * 100.0, F.col("_t0").cast("double")), 2), F.lit(0.0)).alias("on_time_pct"),
        F.coalesce(F.round(F.try_divide(F.col("_n1") * 100.0, F.col("_t1").cast("double")), 2), F.lit(0.0)).alias("late_pct"),
        F.round("_a0", 2).alias("avg_on_time"),
        F.round("_a1", 2).alias("avg_late"),
        poor0.alias("poor_on_time"),
        poor1.alias("poor_late"),
        F.round(poor1 / F.greatest(poor0, F.lit(0.01)), 2).alias("poor_ratio"),
    )


def dashboard(mart: DataFrame, centroids: DataFrame, filters: MartFilter | None = None, names: DataFrame | None = None) -> dict[str, DataFrame]:
    """One dashboard request: every panel over the same filtered view."""
    view = filter_mart(mart, filters)
    return {
        "kpis": kpis(view, mart),
        "monthly": monthly_panel(view),
        "states": state_panel(view, centroids, names),
        "categories": category_panel(view),
        "bands": band_panel(view),
        "reviews": review_panel(view),
    }


def dashboard_summary(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels of one request as (panel, row_no, payload JSON) rows."""
    parts = []
    for name, df in panels.items():
        payload = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
        parts.append(df.select(F.lit(name).alias("panel"), payload.alias("payload")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: The short name of each panel, and the columns that together name one of its rows.
PANEL_ITEMS = {
    "kpis": ("kpis", ()),
    "monthly": ("monthly", ("month",)),
    "states": ("state", ("code",)),
    "categories": ("category", ("category",)),
    "bands": ("band", ("dimension", "band")),
    "reviews": ("review", ("score",)),
}


def panel_measures(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels of one request in one long table: (panel, item, measure, value).

    An item is a row of a panel, "all" where it has just one; its measures are the other
    numeric and boolean columns, with true as 1 and false as 0."""
    parts = []
    for key, df in panels.items():
        panel, items = PANEL_ITEMS[key]
        measures = [f.name for f in df.schema if f.name not in items and isinstance(f.dataType, (T.NumericType, T.BooleanType))]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        item = F.concat_ws(":", *[F.col(c).cast("string") for c in items]) if items else F.lit("all")
        parts.append(df.select(F.lit(panel).alias("panel"), item.alias("item"), F.inline(values)))
    return reduce(DataFrame.unionAll, parts)


# DuckDB twins over `mart` (the built mart) and `view` (its filtered rows).
KPIS_SQL = """
WITH b AS (SELECT count(*) AS n_all, 100.0 * avg(is_late) AS base_rate FROM mart),
v AS (
  SELECT count(*) AS orders, 100.0 * avg(is_late) AS rate, CAST(sum(is_late) AS BIGINT) AS late_orders,
    COALESCE(sum(total_price), 0) AS rev, COALESCE(sum(total_price) FILTER (WHERE is_late = 1), 0) AS risk,
    quantile_cont(distance_km, 0.5) AS md, quantile_cont(actual_delivery_days, 0.5) AS mdd, bool_or(fell_back) AS fell_back
  FROM view
)
SELECT CAST(orders AS BIGINT) AS orders, round(orders * 100.0 / n_all, 1) AS share_of_all, round(rate, 2) AS late_rate,
  late_orders, round(rev, 2) AS revenue, round(risk, 2) AS revenue_at_risk,
  CASE WHEN rev = 0 THEN 0.0 ELSE round(risk * 100.0 / rev, 1) END AS revenue_at_risk_pct,
  round(md, 0) AS median_distance, round(mdd, 1) AS median_delivery_days, round(rate - base_rate, 2) AS gap_to_base,
  fell_back
FROM v, b
"""

MONTHLY_PANEL_SQL = """
SELECT strftime(purchase_month, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders, round(100.0 * avg(is_late), 2) AS late_rate
FROM view GROUP BY purchase_month HAVING count(*) >= 30 ORDER BY purchase_month
"""

STATE_PANEL_SQL = """
WITH g AS (
  SELECT customer_state, count(*) AS orders, 100.0 * avg(is_late) AS r, sum(total_price) AS rev,
    quantile_cont(distance_km, 0.5) AS md
  FROM view WHERE customer_state IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
)
SELECT customer_state AS code, customer_state AS name, c.lat, c.lng, CAST(orders AS BIGINT) AS orders,
  round(r, 2) AS late_rate, round(rev, 2) AS revenue, round(md, 0) AS median_distance,
  CAST(row_number() OVER (ORDER BY round(r, 2) DESC, customer_state) AS INTEGER) AS position
FROM g JOIN centres c ON g.customer_state = c.state
"""

CATEGORY_PANEL_SQL = """
WITH g AS (
  SELECT primary_category, count(*) AS orders, 100.0 * avg(is_late) AS r
  FROM view WHERE primary_category IS NOT NULL GROUP BY 1 HAVING count(*) >= 40
)
SELECT CAST(row_number() OVER (ORDER BY r DESC, primary_category) AS INTEGER) AS position,
  primary_category AS category, CAST(orders AS BIGINT) AS orders, round(r, 2) AS late_rate
FROM g ORDER BY r DESC, primary_category LIMIT 12
"""

BAND_PANEL_SQL = """
WITH d AS (
  SELECT 'distance' AS dimension, CASE
    WHEN distance_km > 0 AND distance_km <= 50 THEN 1 WHEN distance_km > 50 AND distance_km <= 150 THEN 2
    WHEN distance_km > 150 AND distance_km <= 400 THEN 3 WHEN distance_km > 400 AND distance_km <= 800 THEN 4
    WHEN distance_km > 800 AND distance_km <= 1500 THEN 5 WHEN distance_km > 1500 AND distance_km <= 5000 THEN 6 END AS b, is_late
  FROM view WHERE distance_km IS NOT NULL
  UNION ALL
  SELECT 'promise', CASE
    WHEN estimated_delivery_days > 0 AND estimated_delivery_days <= 7 THEN 1
    WHEN estimated_delivery_days > 7 AND estimated_delivery_days <= 14 THEN 2
    WHEN estimated_delivery_days > 14 AND estimated_delivery_days <= 21 THEN 3
    WHEN estimated_delivery_days > 21 AND estimated_delivery_days <= 30 THEN 4
    WHEN estimated_delivery_days > 30 AND estimated_delivery_days <= 60 THEN 5 END, is_late
  FROM view WHERE estimated_delivery_days IS NOT NULL
)
SELECT dimension, CAST(b AS INTEGER) AS band_index,
  CASE WHEN dimension = 'distance' THEN ['0-50', '50-150', '150-400', '400-800', '800-1500', '1500+'][b]
       ELSE ['0-7', '8-14', '15-21', '22-30', '31-60'][b] END AS band,
  CAST(count(*) AS BIGINT) AS orders, round(100.0 * avg(is_late), 2) AS late_rate
FROM d WHERE b IS NOT NULL GROUP BY dimension, b
"""

REVIEW_PANEL_SQL = """
WITH r AS (SELECT * FROM view WHERE review_score IS NOT NULL),
t AS (
  SELECT count(*) AS reviewed, count(*) FILTER (WHERE is_late = 0) AS t0, count(*) FILTER (WHERE is_late = 1) AS t1,
    avg(review_score) FILTER (WHERE is_late = 0) AS a0, avg(review_score) FILTER (WHERE is_late = 1) AS a1,
    count(*) FILTER (WHERE is_late = 0 AND review_score <= 2) AS p0, count(*) FILTER (WHERE is_late = 1 AND review_score <= 2) AS p1
  FROM r
), s AS (
  SELECT review_score, count(*) FILTER (WHERE is_late = 0) AS n0, count(*) FILTER (WHERE is_late = 1) AS n1 FROM r GROUP BY 1
), j AS (
  SELECT s.*, t.*,
    COALESCE(round(CASE WHEN t0 = 0 THEN NULL ELSE p0 * 100.0 / t0 END, 1), 0.0) AS poor0,
    COALESCE(round(CASE WHEN t1 = 0 THEN NULL ELSE p1 * 100.0 / t1 END, 1), 0.0) AS poor1
  FROM s, t WHERE reviewed > 50
)
SELECT CAST(review_score AS INTEGER) AS score,
  COALESCE(round(CASE WHEN t0 = 0 THEN NULL ELSE n0 * 100.0 / t0 END, 2), 0.0) AS on_time_pct,
  COALESCE(round(CASE WHEN t1 = 0 THEN NULL ELSE n1 * 100.0 / t1 END, 2), 0.0) AS late_pct,
  round(a0, 2) AS avg_on_time, round(a1, 2) AS avg_late, poor0 AS poor_on_time, poor1 AS poor_late,
  round(poor1 / greatest(poor0, 0.01), 2) AS poor_ratio
FROM j
"""
