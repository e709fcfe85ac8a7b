"""How far new requests have moved from the order history, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.columns import join_one_row
from delayscope.functions.quantiles import multi_column_quantiles

NUMBERS = [
    "estimated_delivery_days", "distance_km", "total_price", "total_freight", "total_weight_g", "n_items", "n_sellers", "max_installments",
    "late_probability",
]
TEXTS = ["customer_state", "seller_state", "primary_category", "payment_type"]
DECILES = [i / 10 for i in range(1, 10)]
#: Shares of a bin count as this much at least, so that an empty bin has a finite index.
LEAST_SHARE = 0.0001


def population_stability(
    history: DataFrame, requests: DataFrame, numbers: Sequence[str] = NUMBERS, texts: Sequence[str] = TEXTS, limit: float = 0.2
) -> DataFrame:
    """One row per feature: (feature, history_missing, request_missing, psi, drifted).

    A number falls in one of ten bins between the deciles of the history, each text is a
    bin of its own, and so is null. The index sums (r - h) * ln(r / h) over all bins, with
    the shares r of the requests and h of the history; above `limit` the feature has
    drifted. Without history or requests there are no rows."""
    names = [f"d{i}" for i in range(len(DECILES))]
    deciles = multi_column_quantiles(history, numbers, DECILES, names)
    edges = deciles.agg(F.map_from_entries(F.collect_list(F.struct("measure", F.array(*names)))).alias("edges"))  # a row a feature

    def binned(df: DataFrame, side: str) -> DataFrame:
        def number(c: str):
            value = F.col(c).cast("double")
            below = F.size(F.filter(F.coalesce(F.element_at("edges", F.lit(c)), F.array().cast("array<double>")), lambda e: e < value))
            return F.when(value.isNotNull() & ~F.isnan(value), below.cast("string"))

        bins = {c: number(c) for c in numbers} | {c: F.col(c) for c in texts}
        cells = F.array(*(F.struct(F.lit(c).alias("feature"), b.cast("string").alias("bin")) for c, b in bins.items()))
        long = join_one_row(df.select(*bins), edges).select(F.inline(cells))
        return long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias(side))

    both = binned(history, "h").unionByName(binned(requests, "r"), allowMissingColumns=True)
    both = both.groupBy("feature", "bin").agg(F.coalesce(F.sum("h"), F.lit(0)).alias("h"), F.coalesce(F.sum("r"), F.lit(0)).alias("r"))
    totals = both.groupBy("feature").agg(F.sum("h").alias("all_h"), F.sum("r").alias("all_r")).where("all_h > 0 and all_r > 0")
    shares = both.join(F.broadcast(totals), "feature").select("feature", "bin", (F.col("h") / F.col("all_h")).alias("h"), (F.col("r") / F.col("all_r")).alias("r"))
    h, r = F.greatest("h", F.lit(LEAST_SHARE)), F.greatest("r", F.lit(LEAST_SHARE))
    missing = {side: F.coalesce(F.max(F.when(F.col("bin").isNull(), F.col(side))), F.lit(0.0)) for side in "hr"}
    return shares.groupBy("feature").agg(
        missing["h"].alias("history_missing"), missing["r"].alias("request_missing"), F.sum((r - h) * F.ln(r / h)).alias("psi")
    ).withColumn("drifted", F.col("psi") > limit)


# DuckDB twin over the views `history` and `requests`, with the default features.
POPULATION_STABILITY_SQL = (
    "WITH edges AS (SELECT "
    + ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), {DECILES}) AS {c}" for c in NUMBERS)
    + " FROM history), bins AS ("
    + " UNION ALL ".join(
        f"SELECT '{side}' AS side, '{c}' AS feature, "
        + (f"CASE WHEN t.{c} IS NOT NULL THEN CAST(len(list_filter(e.{c}, lambda d: d < t.{c})) AS VARCHAR) END" if c in NUMBERS else f"t.{c}")
        + f" AS bin FROM {side} t, edges e"
        for side in ("history", "requests")
        for c in NUMBERS + TEXTS
    )
    + f"""), counts AS (SELECT feature, bin, count(*) FILTER (side = 'history') AS h, count(*) FILTER (side = 'requests') AS r FROM bins GROUP BY 1, 2),
shares AS (SELECT feature, bin, h / sum(h) OVER f AS h, r / sum(r) OVER f AS r FROM counts WINDOW f AS (PARTITION BY feature))
SELECT feature, coalesce(max(h) FILTER (bin IS NULL), 0) AS history_missing, coalesce(max(r) FILTER (bin IS NULL), 0) AS request_missing,
  sum((greatest(r, {LEAST_SHARE}) - greatest(h, {LEAST_SHARE})) * ln(greatest(r, {LEAST_SHARE}) / greatest(h, {LEAST_SHARE}))) AS psi, psi > 0.2 AS drifted
FROM shares GROUP BY feature"""
)
