"""Evaluation of scored rows `(model, is_late, score)`: threshold metrics, ROC and
precision-recall curves, areas, Brier score, reliability bins, cost sweeps and
threshold choices.

Scale design: rows are first reduced to one row per (model, distinct score) with
positive and negative counts. Running totals over scores then use two levels:
score-quantile buckets get their offsets from a window over at most a few
hundred bucket rows, and the running count inside each bucket is a window over
that bucket only, so no single task ever sorts one model's whole score table.
The threshold grid is swept from one scan: each row lands in the grid cell of the
highest threshold it reaches, and a running sum over the ~180 cells gives every
threshold's confusion counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.columns import join_one_row
from delayscope.functions.quantiles import exact_quantiles

MODEL, LABEL, SCORE = "model", "is_late", "score"


def _z(num: Column, den: Column) -> Column:
    """num / den with 0 on a zero divisor."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_at(scored: DataFrame, threshold: float | Column) -> DataFrame:
    """tp, fp, fn, tn per model when rows scoring at or above `threshold` are flagged."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    flagged = F.col(SCORE) >= t
    late = F.col(LABEL) == 1
    return scored.groupBy(MODEL).agg(
        F.count_if(flagged & late).cast("long").alias("tp"),
        F.count_if(flagged & ~late).cast("long").alias("fp"),
        F.count_if(~flagged & late).cast("long").alias("fn"),
        F.count_if(~flagged & ~late).cast("long").alias("tn"),
    )


def metric_columns(tp="tp", fp="fp", fn="fn", tn="tn") -> list[Column]:
    tp, fp, fn, tn = (F.col(c) for c in (tp, fp, fn, tn))
    precision = _z(tp, tp + fp)
    recall = _z(tp, tp + fn)
    return [
        _z(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _z(2 * precision * recall, precision + recall).alias("f1"),
    ]


def threshold_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 per model at `threshold` (0 on a zero
    denominator)."""
    c = confusion_at(scored, threshold)
    return c.select(MODEL, F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn", *metric_columns())


def confusion_counts(scored: DataFrame, thresholds: Sequence[float] = (0.5, 0.155)) -> DataFrame:
    """TN, FP, FN, TP per model at each threshold, from one scan."""
    late = F.col(LABEL) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        flagged = F.col(SCORE) >= F.lit(float(t))
        aggs += [
            F.count_if(~flagged & ~late).alias(f"tn{i}"),
            F.count_if(flagged & ~late).alias(f"fp{i}"),
            F.count_if(~flagged & late).alias(f"fn{i}"),
            F.count_if(flagged & late).alias(f"tp{i}"),
        ]
    g = scored.groupBy(MODEL).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tn{i}").cast("long").alias("tn"),
                F.col(f"fp{i}").cast("long").alias("fp"),
                F.col(f"fn{i}").cast("long").alias("fn"),
                F.col(f"tp{i}").cast("long").alias("tp"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return g.select(MODEL, F.inline(rows))


def class_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support at `threshold`, with accuracy,
    macro and support-weighted averages."""
    c = confusion_at(scored, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _z(tp, tp + fp), _z(tp, tp + fn)
    p0, r0 = _z(tn, tn + fn), _z(tn, tn + fp)
    f1_1, f1_0 = _z(2 * p1 * r1, p1 + r1), _z(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = _z(tp + tn, n)

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("long").alias("support")
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", _z(p0 * s0 + p1 * s1, n), _z(r0 * s0 + r1 * s1, n), _z(f1_0 * s0 + f1_1 * s1, n), n),
    )
    return c.select(MODEL, F.inline(rows))


def score_counts(scored: DataFrame) -> DataFrame:
    """One row per (model, distinct score): positives and negatives."""
    return scored.groupBy(MODEL, SCORE).agg(
        F.count_if(F.col(LABEL) == 1).cast("long").alias("pos"), F.count_if(F.col(LABEL) == 0).cast("long").alias("neg")
    )


def cumulative_from_top(counts: DataFrame, buckets: int = 256) -> DataFrame:
    """Running totals `cum_pos`, `cum_neg` over scores from the highest down
    (inclusive), per model, plus the model totals `n_pos`, `n_neg`."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(MODEL).agg(F.percentile_approx(SCORE, probs, 10_000).alias("_cuts"))
    # Bucket 0 holds the highest scores; the index never decreases as the score falls.
    b = counts.join(cuts, MODEL).withColumn("_bk", F.size(F.filter("_cuts", lambda c: c > F.col(SCORE)))).drop("_cuts")
    tot = b.groupBy(MODEL, "_bk").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    w_off = Window.partitionBy(MODEL).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(MODEL)
    off = tot.select(
        MODEL,
        "_bk",
        F.coalesce(F.sum("_bp").over(w_off), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(w_off), F.lit(0)).alias("_on"),
        F.sum("_bp").over(w_all).cast("long").alias("n_pos"),
        F.sum("_bn").over(w_all).cast("long").alias("n_neg"),
    )
    w_in = Window.partitionBy(MODEL, "_bk").orderBy(F.desc(SCORE)).rowsBetween(Window.unboundedPreceding, 0)
    return b.join(off, [MODEL, "_bk"]).select(
        MODEL,
        SCORE,
        "pos",
        "neg",
        (F.sum("pos").over(w_in) + F.col("_op")).cast("long").alias("cum_pos"),
        (F.sum("neg").over(w_in) + F.col("_on")).cast("long").alias("cum_neg"),
        "n_pos",
        "n_neg",
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """(fpr, tpr) when flagging at or above each distinct score, per model."""
    c = cumulative_from_top(score_counts(scored))
    return c.select(
        MODEL,
        SCORE,
        F.try_divide(F.col("cum_neg").cast("double"), F.col("n_neg").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("n_pos").cast("double")).alias("tpr"),
    )


def pr_curve(scored: DataFrame) -> DataFrame:
    """(precision, recall) when flagging at or above each distinct score, per model."""
    c = cumulative_from_top(score_counts(scored))
    return c.select(
        MODEL,
        SCORE,
        _z(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        _z(F.col("cum_pos"), F.col("n_pos")).alias("recall"),
    )


def ranking_quality(scored: DataFrame) -> DataFrame:
    """`roc_auc` and `average_precision` of each model (see there) from one pass, with the
    late and on-time rows `n_pos` and `n_neg`."""
    c = cumulative_from_top(score_counts(scored))
    areas = c.groupBy(MODEL).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("_ap_num"),
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return areas.select(
        MODEL,
        F.when(both, F.col("_auc_num") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
        F.when(F.col("n_pos") > 0, F.col("_ap_num") / F.col("n_pos")).alias("average_precision"),
        "n_pos",
        "n_neg",
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Probability that a random late row outscores a random on-time row (ties
    count half); null when a class is absent."""
    return ranking_quality(scored).select(MODEL, "roc_auc", "n_pos", "n_neg")


def average_precision(scored: DataFrame) -> DataFrame:
    """Sum over distinct scores of the recall gain times the precision there."""
    return ranking_quality(scored).select(MODEL, "average_precision")


def brier_score(scored: DataFrame) -> DataFrame:
    """Mean squared gap between score and label, per model."""
    return scored.groupBy(MODEL).agg(
        F.avg(F.pow(F.col(SCORE) - F.col(LABEL), 2)).alias("brier"), F.count(F.lit(1)).cast("long").alias("n")
    )


def reliability_curve(scored: DataFrame, bins: int = 12) -> DataFrame:
    """Mean score and observed rate per quantile bin; a score on an edge goes to
    the lower bin; empty bins are dropped."""
    probs = [i / bins for i in range(1, bins)]
    edges = exact_quantiles(scored, SCORE, probs, [MODEL], [f"e{i}" for i in range(1, bins)], few_groups=True)
    inner = F.array(*[F.col(f"e{i}") for i in range(1, bins)])
    # One edges row per model: broadcast onto the rows.
    j = scored.join(F.broadcast(edges.select(MODEL, inner.alias("_edges"))), MODEL)
    j = j.withColumn("bin", F.size(F.filter("_edges", lambda e: e < F.col(SCORE))).cast("int"))
    return j.groupBy(MODEL, "bin").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(SCORE).alias("mean_score"),
        F.avg(F.col(LABEL).cast("double")).alias("observed_rate"),
    )


GRID_STEPS = 200
GRID_FIRST, GRID_LAST = 10, 190
COST_RATIOS = (3, 5, 10)


def _grid_cell(score: Column, steps: int) -> Column:
    """The largest i with i/steps <= score (exact on the double grid)."""
    c0 = F.floor(score * steps).cast("int")
    return (
        F.when((c0 + 1) / F.lit(float(steps)) <= score, c0 + 1)
        .when(c0 / F.lit(float(steps)) > score, c0 - 1)
        .otherwise(c0)
    )


def threshold_sweep(
    scored: DataFrame,
    ratios: Sequence[int] = COST_RATIOS,
    steps: int = GRID_STEPS,
    first: int = GRID_FIRST,
    last: int = GRID_LAST,
) -> DataFrame:
    """Per model, miss-cost ratio R and grid threshold t = i/steps: fn, fp,
    cost = R*fn + fp, cost over the grid's largest cost, precision and recall."""
    cell = F.least(F.greatest(_grid_cell(F.col(SCORE), steps), F.lit(first - 1)), F.lit(last))
    counts = scored.select(MODEL, LABEL, cell.alias("cell")).groupBy(MODEL, "cell").agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg")
    )
    # Complete the grid with empty cells so every threshold gets a row.
    grid = counts.select(MODEL).distinct().select(
        MODEL, F.explode(F.sequence(F.lit(first - 1), F.lit(last))).alias("cell"), F.lit(0).alias("pos"), F.lit(0).alias("neg")
    )
    full = counts.unionByName(grid).groupBy(MODEL, "cell").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # At most (last - first + 2) cells per model: a small window.
    w = Window.partitionBy(MODEL).orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    wa = Window.partitionBy(MODEL)
    cum = full.select(
        MODEL,
        "cell",
        F.sum("pos").over(w).alias("tp"),
        F.sum("neg").over(w).alias("fp"),
        F.sum("pos").over(wa).alias("_P"),
    ).where(F.col("cell") >= first)
    cum = cum.withColumn("fn", F.col("_P") - F.col("tp"))
    swept = cum.select(
        MODEL,
        F.explode(F.array(*[F.lit(int(r)) for r in ratios])).alias("ratio"),
        (F.col("cell") / F.lit(float(steps))).alias("threshold"),
        F.col("fn").cast("long").alias("fn"),
        F.col("fp").cast("long").alias("fp"),
        _z(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _z(F.col("tp"), F.col("_P")).alias("recall"),
    ).withColumn("cost", (F.col("ratio") * F.col("fn") + F.col("fp")).cast("long"))
    wr = Window.partitionBy(MODEL, "ratio")
    return swept.select(
        MODEL,
        F.col("ratio").cast("int"),
        "threshold",
        "fn",
        "fp",
        "cost",
        F.try_divide(F.col("cost").cast("double"), F.max("cost").over(wr).cast("double")).alias("cost_norm"),
        "precision",
        "recall",
    )


def best_threshold(scored: DataFrame, ratios: Sequence[int] = COST_RATIOS, **grid) -> DataFrame:
    """Per model and ratio: the cheapest grid threshold (lowest on ties), its cost,
    precision and recall, and the saving against flagging nothing."""
    sweep = threshold_sweep(scored, ratios, **grid)
    pos = scored.groupBy(MODEL).agg(F.count_if(F.col(LABEL) == 1).alias("_P"))
    best = sweep.groupBy(MODEL, "ratio").agg(
        F.min_by(F.struct("threshold", "cost", "precision", "recall"), F.struct("cost", "threshold")).alias("_b")
    )
    j = best.join(pos, MODEL)
    base = (F.col("ratio") * F.col("_P")).cast("long")
    return j.select(
        MODEL,
        "ratio",
        F.col("_b.threshold").alias("threshold"),
        F.col("_b.cost").alias("cost"),
        F.col("_b.precision").alias("precision"),
        F.col("_b.recall").alias("recall"),
        base.alias("baseline_cost"),
        F.try_divide(F.col("_b.cost").cast("double"), base.cast("double")).alias("_r"),
    ).select(
        MODEL, "ratio", "threshold", "cost", "precision", "recall", "baseline_cost",
        F.when(F.col("baseline_cost") != 0, F.lit(1.0) - F.col("_r")).alias("saving"),
    )


def group_thresholds(scored: DataFrame, group: str, ratio: int = 5, min_rows: int = 200) -> DataFrame:
    """The cheapest grid threshold of each group with at least `min_rows` rows, and what
    the cheapest threshold over all rows would cost it: (group, orders, late_orders,
    threshold, cost, shared_threshold, shared_cost). Rows without a group count for the
    shared threshold only."""
    known = scored.where(F.col(group).isNotNull())
    shared = best_threshold(scored.select(F.lit("all").alias(MODEL), LABEL, SCORE), [ratio]).select(F.col("threshold").alias("shared_threshold"))
    sizes = known.groupBy(group).agg(F.count(F.lit(1)).alias("orders"), F.sum(LABEL).cast("long").alias("late_orders"))
    sizes = sizes.where(F.col("orders") >= min_rows)
    sweep = threshold_sweep(known.select(F.col(group).alias(MODEL), LABEL, SCORE), [ratio])
    costs = join_one_row(sweep, shared).groupBy(MODEL).agg(
        F.min(F.struct("cost", "threshold")).alias("best"),
        F.max(F.when(F.col("threshold") == F.col("shared_threshold"), F.col("cost"))).alias("shared_cost"),
        F.first("shared_threshold").alias("shared_threshold"),
    )
    return sizes.join(costs.withColumnRenamed(MODEL, group), group).select(
        group, "orders", "late_orders", "best.threshold", "best.cost", "shared_threshold", "shared_cost"
    )


def max_f1_threshold(scored: DataFrame) -> DataFrame:
    """The distinct score whose flagging gives the highest F1 (lowest on ties)."""
    c = cumulative_from_top(score_counts(scored))
    p = _z(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    r = _z(F.col("cum_pos"), F.col("n_pos"))
    f = c.select(MODEL, SCORE, p.alias("precision"), r.alias("recall")).withColumn(
        "f1", _z(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    best = f.groupBy(MODEL).agg(
        F.max_by(F.struct(SCORE, "f1", "precision", "recall"), F.struct("f1", (-F.col(SCORE)).alias("neg"))).alias("_b")
    )
    return best.select(
        MODEL,
        F.col("_b.score").alias("threshold"),
        F.col("_b.f1").alias("f1"),
        F.col("_b.precision").alias("precision"),
        F.col("_b.recall").alias("recall"),
    )


def compare_thresholds(scored: DataFrame, default: float = 0.5, ratio: int = 5, **grid) -> DataFrame:
    """Precision, recall, F1 and cost (ratio*fn + fp) at the default cut-off, the
    max-F1 threshold and the min-cost threshold, against flagging nothing."""
    mf = max_f1_threshold(scored).select(MODEL, F.lit("max_f1").alias("choice"), "threshold")
    mc = best_threshold(scored, [ratio], **grid).select(MODEL, F.lit("min_cost").alias("choice"), "threshold")
    models = scored.select(MODEL).distinct()
    dflt = models.select(MODEL, F.lit("default").alias("choice"), F.lit(float(default)).alias("threshold"))
    none = models.select(MODEL, F.lit("flag_none").alias("choice"), F.lit(None).cast("double").alias("threshold"))
    choices = dflt.unionByName(mf).unionByName(mc).unionByName(none)
    # Four candidate thresholds per model: a bounded table joined onto the rows.
    j = scored.join(F.broadcast(choices), MODEL)
    flagged = F.coalesce(F.col(SCORE) >= F.col("threshold"), F.lit(False))
    late = F.col(LABEL) == 1
    c = j.groupBy(MODEL, "choice", "threshold").agg(
        F.count_if(flagged & late).alias("tp"),
        F.count_if(flagged & ~late).alias("fp"),
        F.count_if(~flagged & late).alias("fn"),
        F.count_if(~flagged & ~late).alias("tn"),
    )
    m = c.select(MODEL, "choice", "threshold", *metric_columns(), (F.lit(ratio) * F.col("fn") + F.col("fp")).cast("long").alias("cost"))
    return m.select(MODEL, "choice", "threshold", "precision", "recall", "f1", "cost")


def compare_models(scored: DataFrame, baseline: str = "always_on_time", threshold: float = 0.5) -> DataFrame:
    """Models plus an always-on-time baseline ranked by ROC-AUC (ties by name),
    with their metrics at `threshold`; the top row wins."""
    rows = scored.select(MODEL, LABEL, SCORE)
    # The baseline scores the rows of one model (every model scores the same orders).
    first = rows.agg(F.min(MODEL).alias("_m"))
    base = (
        join_one_row(rows, first)
        .where(F.col(MODEL) == F.col("_m"))
        .select(F.lit(baseline).alias(MODEL), LABEL, F.lit(0.0).alias(SCORE))
    )
    allm = rows.unionByName(base)
    tm = threshold_metrics(allm, threshold).select(MODEL, "accuracy", "precision", "recall", "f1")
    auc = roc_auc(allm).select(MODEL, "roc_auc")
    ap = average_precision(allm)
    j = tm.join(auc, MODEL).join(ap, MODEL)
    w = Window.orderBy(F.desc_nulls_last("roc_auc"), F.asc(MODEL))
    return j.select("*", F.row_number().over(w).cast("int").alias("rank")).withColumn("is_winner", F.col("rank") == 1)


def calibration_summary(variants: DataFrame) -> DataFrame:
    """Raw against calibrated scores (rows keyed by `model` = variant): mean score,
    Brier, ROC-AUC, average precision and mean score over the true late rate."""
    stats = variants.groupBy(MODEL).agg(
        F.avg(SCORE).alias("mean_score"),
        F.avg(F.pow(F.col(SCORE) - F.col(LABEL), 2)).alias("brier"),
        F.avg(F.col(LABEL).cast("double")).alias("_rate"),
    )
    j = stats.join(roc_auc(variants).select(MODEL, "roc_auc"), MODEL).join(average_precision(variants), MODEL)
    return j.select(
        F.col(MODEL).alias("variant"),
        "mean_score",
        "brier",
        "roc_auc",
        "average_precision",
        F.try_divide(F.col("mean_score"), F.col("_rate")).alias("overstatement"),
    )


METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc", "average_precision", "brier"]


def model_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Long (model, metric, value) table of the headline metrics."""
    tm = threshold_metrics(scored, threshold).select(MODEL, "accuracy", "precision", "recall", "f1")
    j = tm.join(ranking_quality(scored), MODEL).join(brier_score(scored).select(MODEL, "brier"), MODEL)
    return j.select(
        MODEL,
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRIC_NAMES])),
    )
