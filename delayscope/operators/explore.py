"""Exploratory statistics of late deliveries over the analytical table: rates by
band, month, state and category; histograms; box-plot statistics; outliers;
correlations; and the review crosstab.

Group-level results are small (bands, months, states, categories), so picking
the best and worst group or ranking groups runs over the grouped result, never
over order rows. Quantiles use the exact two-pass kernel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.columns import band_index, band_label, join_one_row, month_start
from delayscope.functions.quantiles import exact_quantiles, unpivot_measures

EFFECT_DISTANCE_EDGES = [0, 50, 150, 400, 800, 1500, 4000]
EFFECT_DISTANCE_LABELS = ["0-50", "50-150", "150-400", "400-800", "800-1500", "1500 km +"]
PROMISE_EDGES = [0, 7, 14, 21, 30, 60]
PROMISE_LABELS = ["0-7", "8-14", "15-21", "22-30", "31-60"]


def late_rate(label: str = "is_late") -> Column:
    """Percent of rows with the label set."""
    return F.avg(F.col(label).cast("double")) * F.lit(100.0)


def rate_by(df: DataFrame, keys: Sequence[str], min_count: int = 1, label: str = "is_late") -> DataFrame:
    """Orders and late rate per group of non-null keys with at least `min_count` rows."""
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return (
        kept.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias("orders"), late_rate(label).alias("late_rate"))
        .where(F.col("orders") >= min_count)
    )


def band_effect(df: DataFrame, column: str, edges, labels) -> DataFrame:
    b = df.where(F.col(column).isNotNull()).withColumn("band_index", band_index(column, edges))
    return rate_by(b, ["band_index"]).select(
        F.col("band_index").cast("int"), band_label("band_index", labels).alias("band"), "orders", "late_rate"
    )


def distance_effect(df: DataFrame, edges=EFFECT_DISTANCE_EDGES, labels=EFFECT_DISTANCE_LABELS) -> DataFrame:
    """Orders and late rate per distance band, and how many times the farthest
    present band's rate is the nearest one's."""
    bands = band_effect(df, "distance_km", edges, labels)
    ends = bands.agg(
        F.max_by("late_rate", "band_index").alias("_far"), F.min_by("late_rate", "band_index").alias("_near")
    )
    return join_one_row(bands, ends).select(
        "band_index", "band", "orders", "late_rate", F.try_divide(F.col("_far"), F.col("_near")).alias("far_near_ratio")
    )


def promise_effect(df: DataFrame, edges=PROMISE_EDGES, labels=PROMISE_LABELS) -> DataFrame:
    """Orders and late rate per promised-window band (0 to 60 days)."""
    kept = df.where(F.col("estimated_delivery_days").between(edges[0], edges[-1]))
    return band_effect(kept, "estimated_delivery_days", edges, labels)


def monthly_trend(df: DataFrame, min_orders: int = 100) -> DataFrame:
    """Volume and late rate per purchase month with enough orders; the best and
    worst month (earliest on ties) and the worst-to-best ratio."""
    m = rate_by(df.withColumn("month", month_start("order_purchase_timestamp")), ["month"], min_orders)
    ends = m.agg(
        F.min_by("month", F.struct("late_rate", "month")).alias("_best"),
        F.min_by("month", F.struct((-F.col("late_rate")).alias("neg"), "month")).alias("_worst"),
        F.min("late_rate").alias("_lo"),
        F.max("late_rate").alias("_hi"),
    )
    return join_one_row(m, ends).select(
        "month",
        "orders",
        "late_rate",
        (F.col("month") == F.col("_best")).alias("is_best"),
        (F.col("month") == F.col("_worst")).alias("is_worst"),
        F.try_divide(F.col("_hi"), F.col("_lo")).alias("worst_best_ratio"),
    )


def state_ranking(df: DataFrame, min_orders: int = 200) -> DataFrame:
    """Customer states with enough orders: late rate, mean distance, whether above
    the overall rate, ranked worst first (ties by state)."""
    g = (
        df.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            late_rate().alias("late_rate"),
            F.avg("distance_km").alias("mean_distance_km"),
        )
        .where(F.col("orders") >= min_orders)
    )
    overall = df.agg(late_rate().alias("_overall"))
    # One row per qualifying state: a single ordered window over a few dozen rows.
    w = Window.orderBy(F.desc("late_rate"), F.asc("customer_state"))
    return join_one_row(g, overall).select(
        "customer_state",
        "orders",
        "late_rate",
        "mean_distance_km",
        (F.col("late_rate") > F.col("_overall")).alias("above_overall"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def category_extremes(df: DataFrame, min_orders: int = 300, top: int = 10, bottom: int = 5) -> DataFrame:
    """The `top` worst and `bottom` best categories by late rate among those with
    at least `min_orders` orders, with mean order weight."""
    g = (
        df.where(F.col("primary_category").isNotNull())
        .groupBy("primary_category")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            late_rate().alias("late_rate"),
            F.avg("total_weight_g").alias("mean_weight_g"),
        )
        .where(F.col("orders") >= min_orders)
    )
    worst_w = Window.orderBy(F.desc("late_rate"), F.asc("primary_category"))
    best_w = Window.orderBy(F.asc("late_rate"), F.asc("primary_category"))
    cols = ["primary_category", "orders", "late_rate", "mean_weight_g"]
    worst = g.select(F.lit("worst").alias("side"), F.row_number().over(worst_w).cast("int").alias("rank"), *cols)
    best = g.select(F.lit("best").alias("side"), F.row_number().over(best_w).cast("int").alias("rank"), *cols)
    return worst.where(F.col("rank") <= top).unionByName(best.where(F.col("rank") <= bottom))


def _bin_of(x: Column, lo: Column, width: Column, bins: int) -> Column:
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.when(width == 0, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def class_histogram(df: DataFrame, column: str = "distance_km", by: str = "is_late", bins: int = 60) -> DataFrame:
    """Equal-width histogram (counts and density) of `column` per value of `by`
    over that group's own range; all bins are listed, empty ones with zero. A
    group whose values are all equal has a single bin with null density. Used
    for distance by outcome (60 bins) and for raw against calibrated scores
    (40 bins, grouped by variant)."""
    rows = df.where(F.col(column).isNotNull() & F.col(by).isNotNull()).select(
        F.col(by).alias("_g"), F.col(column).cast("double").alias("_x")
    )
    stats = rows.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # One stats row per class value: a bounded lookup, broadcast.
    counts = (
        rows.join(F.broadcast(stats), "_g")
        .select("_g", _bin_of(F.col("_x"), F.col("_lo"), F.col("_w"), bins).alias("bin"))
        .groupBy("_g", "bin")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    grid = stats.select(
        "*",
        F.explode(F.when(F.col("_w") == 0, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    j = grid.join(counts, ["_g", "bin"], "left")
    n = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    return j.select(
        F.col("_g").alias(by),
        F.col("bin").cast("int"),
        F.when(F.col("_w") == 0, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        F.when(F.col("_w") == 0, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        n.alias("n"),
        F.when(F.col("_w") == 0, F.lit(None).cast("double")).otherwise(n / (F.col("_n") * F.col("_w"))).alias("density"),
    )


TRIMMED_MEASURES = [
    "total_price",
    "total_freight",
    "total_weight_g",
    "distance_km",
    "estimated_delivery_days",
    "actual_delivery_days",
]


def trimmed_histograms(df: DataFrame, measures: Sequence[str] = TRIMMED_MEASURES, q: float = 0.99, bins: int = 50) -> DataFrame:
    """Per measure: 50-bin histogram of the values at or below the exact p99,
    between the smallest value and p99, with the untrimmed median."""
    long = unpivot_measures(df, measures).where(F.col("value").isNotNull())
    qs = exact_quantiles(long, "value", [0.5, q], ["measure"], ["median", "p99"], few_groups=True)
    lo = long.groupBy("measure").agg(F.min("value").alias("_lo"))
    stats = qs.join(lo, "measure").withColumn("_w", (F.col("p99") - F.col("_lo")) / F.lit(float(bins)))
    # One stats row per measure: broadcast.
    kept = long.join(F.broadcast(stats), "measure").where(F.col("value") <= F.col("p99"))
    counts = kept.select("measure", _bin_of(F.col("value"), F.col("_lo"), F.col("_w"), bins).alias("bin")).groupBy(
        "measure", "bin"
    ).agg(F.count(F.lit(1)).alias("_c"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    j = grid.join(counts, ["measure", "bin"], "left")
    return j.select(
        "measure",
        F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("n"),
        "p99",
        "median",
    )


BOX_MEASURES = ["total_price", "total_freight", "total_weight_g", "distance_km"]


def box_stats(df: DataFrame, measures: Sequence[str] = BOX_MEASURES, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts for each measure over all rows, and
    for promised days (0 to 60) per outcome."""
    overall = unpivot_measures(df, measures).withColumn("_cls", F.lit(-1))
    promise = df.where(F.col("estimated_delivery_days").between(0, 60) & F.col("is_late").isNotNull()).select(
        F.lit("estimated_delivery_days").alias("measure"),
        F.col("estimated_delivery_days").cast("double").alias("value"),
        F.col("is_late").cast("int").alias("_cls"),
    )
    long = overall.unionByName(promise).where(F.col("value").isNotNull())
    groups = ["measure", "_cls"]
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], groups, ["q1", "median", "q3"], with_count="n", few_groups=True)
    qs = qs.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumns(
        {"_lf": F.col("q1") - k * F.col("_iqr"), "_uf": F.col("q3") + k * F.col("_iqr")}
    )
    # At most a handful of groups: broadcast them back onto the values.
    j = long.join(F.broadcast(qs.select("measure", "_cls", "_lf", "_uf")), ["measure", "_cls"])
    wh = j.groupBy("measure", "_cls").agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper_whisker"),
    )
    out = qs.join(wh, ["measure", "_cls"])
    j2 = long.join(F.broadcast(out.select("measure", "_cls", "lower_whisker", "upper_whisker")), ["measure", "_cls"])
    outl = j2.groupBy("measure", "_cls").agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")))
        .cast("long")
        .alias("n_outliers")
    )
    return out.join(outl, ["measure", "_cls"]).select(
        "measure",
        F.when(F.col("_cls") >= 0, F.col("_cls")).cast("int").alias("is_late"),
        "n",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )


def iqr_outliers(df: DataFrame, column: str = "total_price", k: float = 1.5) -> DataFrame:
    """Values strictly outside the k*IQR fences: count and share, with the
    median and maximum; rows are only reported."""
    qs = exact_quantiles(df, column, [0.25, 0.5, 0.75], names=["q1", "median", "q3"], with_count="n")
    qs = qs.withColumns(
        {
            "lower_fence": F.col("q1") - k * (F.col("q3") - F.col("q1")),
            "upper_fence": F.col("q3") + k * (F.col("q3") - F.col("q1")),
        }
    )
    vals = df.select(F.col(column).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    j = join_one_row(vals, qs.select("lower_fence", "upper_fence"))
    agg = j.agg(
        F.count_if((F.col("_x") < F.col("lower_fence")) | (F.col("_x") > F.col("upper_fence"))).cast("long").alias("n_outliers"),
        F.max("_x").alias("max"),
    )
    return join_one_row(qs, agg).select(
        "n",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "n_outliers",
        F.try_divide(F.col("n_outliers") * 100.0, F.col("n").cast("double")).alias("pct_outliers"),
        "median",
        "max",
    )


CORRELATION_COLUMNS = [
    "is_late",
    "distance_km",
    "estimated_delivery_days",
    "total_price",
    "total_freight",
    "total_weight_g",
    "n_items",
    "n_sellers",
    "max_installments",
    "freight_ratio",
    "same_state",
    "purchase_month",
]


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair of columns, each over the rows where both
    are present; null with fewer than two such rows or zero variance. One scan:
    the 66 pairwise co-moments are aggregated together."""
    cols = list(columns)
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, x in enumerate(cols):
        aggs += [F.regr_count(F.col(x), F.col(x)).alias(f"_n_{i}_{i}"), F.regr_sxx(F.col(x), F.col(x)).alias(f"_v_{i}")]
        for j in range(i + 1, len(cols)):
            y = cols[j]
            aggs += [
                F.regr_sxy(F.col(y), F.col(x)).alias(f"_sxy_{i}_{j}"),
                F.regr_sxx(F.col(y), F.col(x)).alias(f"_sxx_{i}_{j}"),
                F.regr_syy(F.col(y), F.col(x)).alias(f"_syy_{i}_{j}"),
            ]
    m = d.agg(*aggs)
    entries = []
    for i, x in enumerate(cols):
        diag = F.when((F.col(f"_n_{i}_{i}") >= 2) & (F.col(f"_v_{i}") > 0), F.lit(1.0))
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(x).alias("y"), diag.alias("r")))
        for j in range(i + 1, len(cols)):
            den = F.sqrt(F.col(f"_sxx_{i}_{j}") * F.col(f"_syy_{i}_{j}"))
            r = F.when(den > 0, F.col(f"_sxy_{i}_{j}") / den)
            entries.append(F.struct(F.lit(x).alias("x"), F.lit(cols[j]).alias("y"), r.alias("r")))
            entries.append(F.struct(F.lit(cols[j]).alias("x"), F.lit(x).alias("y"), r.alias("r")))
    return m.select(F.inline(F.array(*entries)))


def top_correlations(df: DataFrame, label: str = "is_late", k: int = 3, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Features with the largest absolute correlation with the label, sign kept."""
    feats = [c for c in columns if c != label]
    m = correlation_matrix(df, [label, *feats]).where((F.col("x") == label) & (F.col("y") != label))
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.asc("y"))
    return (
        m.select(F.row_number().over(w).cast("int").alias("rank"), F.col("y").alias("feature"), "r")
        .where(F.col("rank") <= k)
    )


def review_crosstab(reviewed: DataFrame, scores: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Percent of each present outcome's reviewed orders giving each score, zeros
    included for unseen combinations. `reviewed` has is_late and review_score."""
    counts = reviewed.groupBy("is_late", "review_score").agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy("is_late").agg(F.sum("_c").alias("_t"))
    grid = totals.select("is_late", "_t", F.explode(F.array(*[F.lit(s) for s in scores])).alias("review_score"))
    j = grid.join(counts, ["is_late", "review_score"], "left")
    n = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    return j.select(
        F.col("is_late").cast("int"), F.col("review_score").cast("int"), n.alias("n"), (n * 100.0 / F.col("_t")).alias("pct")
    )


def review_impact(reviewed: DataFrame, poor_max: int = 2) -> DataFrame:
    """Mean review score per outcome, their gap, the share of poor scores per
    outcome and the late-to-on-time ratio of those shares."""
    s = F.col("review_score")
    late = F.col("is_late") == 1
    on_time = F.col("is_late") == 0
    a = reviewed.agg(
        F.avg(F.when(on_time, s)).alias("mean_on_time"),
        F.avg(F.when(late, s)).alias("mean_late"),
        F.try_divide(F.count_if(on_time & (s <= poor_max)) * 100.0, F.count_if(on_time).cast("double")).alias("poor_pct_on_time"),
        F.try_divide(F.count_if(late & (s <= poor_max)) * 100.0, F.count_if(late).cast("double")).alias("poor_pct_late"),
    )
    return a.select(
        "mean_on_time",
        "mean_late",
        (F.col("mean_on_time") - F.col("mean_late")).alias("mean_gap"),
        "poor_pct_on_time",
        "poor_pct_late",
        F.when(F.col("poor_pct_on_time") != 0, F.col("poor_pct_late") / F.col("poor_pct_on_time")).alias("poor_ratio"),
    )
