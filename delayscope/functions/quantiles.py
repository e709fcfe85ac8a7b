"""Exact quantiles that stay distributed when one group holds most of the rows.

Spark's exact `percentile` keeps every distinct value of a group in one hash map,
so a hot group (one postcode with a tenth of all GPS readings, or a global median
over billions of orders) ends up in a single task's memory. `exact_quantiles`
instead makes two passes over the input:

1. a `percentile_approx` sketch per group (bounded memory, partial aggregation)
   gives, for each wanted probability p, a value bracket [lo, hi] that holds
   ranks p*(n-1) +- a margin wider than the sketch's rank error (a group with
   fewer than `small_group_rows` rows simply uses its whole range);
2. every row is tagged with its exact value when it falls inside a bracket, or
   with the gap between brackets it falls into, and the tags are counted. Per
   group this leaves a small table: the distinct in-bracket values plus one row
   per gap, each with a count.

A running count over that small table, ordered by value, gives every value's
exact rank, hence the exact order statistics and their linear interpolation at
position p * (n - 1) from 0, as numpy, pandas and DuckDB's `quantile_cont` define
it. The plan checks that each bracket really held its ranks and raises an error
otherwise, so a result is never silently approximate. Nulls and NaNs are
skipped; groups with a null key are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
# Groups smaller than this keep every distinct value (a bounded per-group table);
# larger groups use sketch brackets, whose margin then dwarfs the sketch's error.
SMALL_GROUP_ROWS = 100_000


def _join_groups(left: DataFrame, right: DataFrame, keys: list[str], few: bool = False) -> DataFrame:
    if keys:
        return left.join(F.broadcast(right) if few else right, keys)
    # Without keys the right side is a single row: broadcast it on a constant key.
    return left.withColumn("_gk", F.lit(0)).join(F.broadcast(right.withColumn("_gk", F.lit(0))), "_gk").drop("_gk")


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    with_count: str | None = None,
    small_group_rows: int = SMALL_GROUP_ROWS,
    few_groups: bool = False,
) -> DataFrame:
    """One row per group of `keys` (one row overall without keys) holding the exact
    quantile of `value` for each probability in `probs`, named by `names`.

    Groups without any non-null value are absent; without keys, their quantiles are null. `with_count` adds the number of
    non-null values under that name. Set `few_groups` when the keys are a fixed small
    set, such as measure names or classes: the brackets are then broadcast, so the rows
    of a few large groups are never shuffled onto a few tasks.
    """
    keys = list(keys)
    order = sorted(range(len(probs)), key=lambda i: probs[i])
    all_names = list(names) if names is not None else [f"q{i}" for i in range(len(order))]
    names = [all_names[i] for i in order]
    probs = [float(probs[i]) for i in order]
    k = len(probs)
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    for key in keys:
        base = base.where(F.col(key).isNotNull())

    # Pass 1: per-group sketch -> brackets around the wanted ranks.
    margin = 4.0 / accuracy
    sketch_probs = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    stats = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", sketch_probs, accuracy).alias("_qa"),
    )
    # The sketch path needs the margin to span many ranks: below that size a
    # group keeps its whole range, which is exact and still bounded.
    whole_range_below = max(small_group_rows, int(math.ceil(32 / margin)))
    small_group = F.col("_n") < F.lit(whole_range_below)
    cols = [*keys, "_n"]
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        cols += [
            F.when(small_group, F.col("_min")).otherwise(F.col("_qa")[i]).alias(f"_lo{i}"),
            F.when(small_group, F.col("_max")).otherwise(F.col("_qa")[k + i]).alias(f"_hi{i}"),
            F.floor(pos).cast("long").alias(f"_rl{i}"),
            F.ceil(pos).cast("long").alias(f"_rh{i}"),
            (pos - F.floor(pos)).alias(f"_fr{i}"),
        ]
    stats = stats.select(*cols)

    # Pass 2: exact values inside a bracket, a gap number outside all of them.
    bounds = [f"_{b}{i}" for i in range(k) for b in ("lo", "hi")]
    tagged = _join_groups(base, stats.select(*keys, *bounds), keys, few_groups)
    inside = None
    for i in range(k):
        c = (F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}"))
        inside = c if inside is None else (inside | c)
    gap = F.lit(0)
    for i in range(k):
        gap = gap + F.when(F.col(f"_lo{i}") > F.col("_v"), 1).otherwise(0)
    small = (
        tagged.select(
            *keys,
            F.when(inside, F.col("_v")).alias("_tv"),
            F.when(inside, F.lit(-1)).otherwise(gap).alias("_gap"),
            "_v",
        )
        .groupBy(*keys, "_gap", "_tv")
        .agg(F.count(F.lit(1)).alias("_c"), F.max("_v").alias("_rep"))
    )

    # Exact ranks: running count over the small per-group table, ordered by value.
    part = [F.col(c) for c in keys] if keys else [F.lit(0)]
    w = Window.partitionBy(*part).orderBy("_rep", F.col("_tv").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = _join_groups(small.withColumn("_cum", F.sum("_c").over(w)), stats, keys, few_groups)
    aggs = [F.first("_n").alias("_n")]
    for i in range(k):
        inb = F.col("_tv").isNotNull() & (F.col("_tv") >= F.col(f"_lo{i}")) & (F.col("_tv") <= F.col(f"_hi{i}"))
        aggs += [
            F.min(F.when(inb & (F.col("_cum") > F.col(f"_rl{i}")), F.col("_tv"))).alias(f"_xl{i}"),
            F.min(F.when(inb & (F.col("_cum") > F.col(f"_rh{i}")), F.col("_tv"))).alias(f"_xh{i}"),
            F.sum(F.when(F.col("_rep") < F.col(f"_lo{i}"), F.col("_c")).otherwise(0)).alias(f"_b{i}"),
            F.sum(F.when(F.col("_rep") <= F.col(f"_hi{i}"), F.col("_c")).otherwise(0)).alias(f"_e{i}"),
            F.first(f"_rl{i}").alias(f"_rl{i}"),
            F.first(f"_rh{i}").alias(f"_rh{i}"),
            F.first(f"_fr{i}").alias(f"_fr{i}"),
        ]
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = [*keys]
    for i, name in enumerate(names):
        ok = (F.col(f"_b{i}") <= F.col(f"_rl{i}")) & (F.col(f"_e{i}") > F.col(f"_rh{i}"))
        xl, xh, fr = F.col(f"_xl{i}"), F.col(f"_xh{i}"), F.col(f"_fr{i}")
        val = F.when(fr == 0, xl).otherwise(xl + (xh - xl) * fr)
        missed = F.raise_error(F.lit("quantile bracket missed its rank")).cast("double")
        # Without keys, no value at all still gives a row.
        out.append(F.when(F.col("_n").isNull(), None).when(ok, val).otherwise(missed).alias(name))
    if with_count:
        out.append(F.coalesce("_n", F.lit(0)).cast("long").alias(with_count))
    ordered = [*keys, *all_names] + ([with_count] if with_count else [])
    return picked.select(*out).select(*ordered)


def exact_median(df: DataFrame, value: str | Column, keys: Sequence[str] = (), name: str = "median", **kw) -> DataFrame:
    """Exact median per group (the mean of the two middle values for even counts)."""
    return exact_quantiles(df, value, [0.5], keys, [name], **kw)


def unpivot_measures(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., measure, value) rows, one per input row and column."""
    keys = list(keys)
    return df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_m"),
    ).select(*keys, "_m.measure", "_m.value")


def multi_column_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], names: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles of several columns per group of `keys`, in one two-pass plan: the
    columns are unpivoted to (measure, value) and grouped by measure."""
    long = unpivot_measures(df, columns, keys)
    return exact_quantiles(long, "value", probs, [*list(keys), "measure"], names, with_count="n", few_groups=not keys)


def column_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = DEFAULT_ACCURACY, small_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """One row (measure, median, n, mean, variance) per column over all of `df`: the exact
    median, and count, mean and population variance of the values that are neither null
    nor NaN. Columns without any value have null statistics.

    The rows stay as wide as they are, and the brackets around the medians are fetched
    first: one aggregation sketches every column, one counts the values below each
    bracket, and only values inside a bracket (a column of fewer than `small_rows` values
    keeps them all) become rows of their own."""
    clean = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    margin = 4.0 / accuracy
    whole_below = max(small_rows, math.ceil(32 / margin))
    measures = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
        "near": lambda v: F.percentile_approx(v, [0.5 - margin, 0.5 + margin], accuracy),
    }
    sketch = df.agg(*[F.struct(*[of(v).alias(m) for m, of in measures.items()]).alias(c) for c, v in clean.items()]).first()
    brackets = {c: (s.low, s.high) if s.n < whole_below else tuple(s.near) for c, s in sketch.asDict().items() if s.n}
    large = [c for c in brackets if sketch[c].n >= whole_below]
    below = df.agg(*[F.count_if(clean[c] < brackets[c][0]).alias(c) for c in large]).first().asDict() if large else {}
    known = df.sparkSession.createDataFrame(
        [(c, sketch[c].n, sketch[c]["mean"], sketch[c].variance, below.get(c, 0)) for c in columns],
        "measure string, n long, mean double, variance double, _below long",
    )
    near = [F.when(clean[c].between(*b), F.struct(F.lit(c).alias("measure"), clean[c].alias("_v"))) for c, b in brackets.items()]
    if not near:
        return known.select("measure", F.lit(None).cast("double").alias("median"), "n", "mean", "variance")
    counts = df.select(F.inline(F.array_compact(F.array(*near)))).groupBy("measure", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy("measure").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    # One row per column: a bounded lookup.
    ranked = counts.withColumn("_upto", upto).join(F.broadcast(known), "measure", "right")
    reached = F.col("_upto") + F.col("_below")
    lower, upper = F.floor((F.col("n") - 1) / 2), F.ceil((F.col("n") - 1) / 2)
    stats = ["measure", "n", "mean", "variance", "_below"]
    found = ranked.groupBy(*stats).agg(
        F.min(F.when(reached > lower, F.col("_v"))).alias("_lower"),
        F.min(F.when(reached > upper, F.col("_v"))).alias("_upper"),
    )
    missed = (F.col("n") > 0) & ((F.col("_below") > lower) | F.col("_upper").isNull())
    median = F.when(missed, F.raise_error(F.lit("median bracket missed its rank")).cast("double")).otherwise(
        F.col("_lower") + (F.col("_upper") - F.col("_lower")) / 2
    )
    return found.select("measure", median.alias("median"), "n", "mean", "variance")
