"""Model preprocessing fitted on training rows: median imputation and
standardisation of the numeric features, and a one-hot vocabulary with a shared
slot for rare levels.

Fitting is distributed (exact medians from the two-pass quantile kernel, means
and population deviations from one aggregation, level counts from one group-by);
only the fitted statistics -- one row per feature and one per level -- reach the
driver, where they become literal expressions. Applying them is a projection, so
encoding stays inside whole-stage code generation.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.functions.columns import join_one_row
from delayscope.functions.quantiles import column_medians
from delayscope.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

MISSING_LEVEL = "missing"


def impute_parameters(rows: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per numeric feature: exact median, then mean and population deviation of
    the median-imputed values, the scale (deviation, or 1 when it is 0) and the
    number of nulls before imputation."""
    stats = column_medians(rows, features)
    total = rows.agg(F.count(F.lit(1)).alias("_rows"))
    n_missing = F.col("_rows") - F.col("n")
    # Mean and deviation after imputation follow from those of the values there are.
    mean = (F.col("n") * F.col("_mean") + n_missing * F.col("median")) / F.col("_rows")
    spread = F.col("n") * (F.col("variance") + F.pow(F.col("_mean") - F.col("mean"), 2))
    spread += F.col("n_missing") * F.pow(F.col("median") - F.col("mean"), 2)
    return (
        join_one_row(stats.withColumnRenamed("mean", "_mean"), total)
        .withColumns({"n_missing": n_missing.cast("long"), "mean": mean})
        .withColumn("std", F.sqrt(spread / F.col("_rows")))
        .select(
            F.col("measure").alias("feature"),
            "median",
            "mean",
            "std",
            F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
            "n_missing",
        )
    )


def category_vocabulary(rows: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES, min_count: int = 30) -> DataFrame:
    """Per (feature, level) seen: count, whether rare (seen under `min_count`
    times) and its one-hot slot; rare levels share the slot after the frequent
    ones, which are numbered in code-point order."""
    long = rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("string"), F.lit(MISSING_LEVEL)).alias("level"))
                    for f in features
                ]
            )
        ).alias("_c")
    ).select("_c.feature", "_c.level")
    counts = long.groupBy("feature", "level").agg(F.count(F.lit(1)).cast("long").alias("n"))
    counts = counts.withColumn("is_rare", F.col("n") < min_count)
    w = Window.partitionBy("feature", "is_rare").orderBy("level")
    n_freq = F.sum(F.when(~F.col("is_rare"), 1).otherwise(0)).over(Window.partitionBy("feature"))
    return counts.select(
        "feature",
        "level",
        "n",
        "is_rare",
        F.when(~F.col("is_rare"), F.row_number().over(w) - 1).otherwise(n_freq).cast("int").alias("slot"),
    )


def one_hot(slot: Column, width: int) -> Column:
    """An array of `width` zeros with 1.0 at `slot`; all zeros when `slot` is null."""
    at = F.array_repeat(F.lit(0.0), slot), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), F.lit(width - 1) - slot)
    return F.coalesce(F.concat(*at), F.array_repeat(F.lit(0.0), width))


@dataclass
class FeatureEncoder:
    """Fitted preprocessing: numeric (median, mean, scale) per feature and the
    level -> slot vocabulary per categorical feature."""

    numeric: list[str]
    categorical: list[str]
    numeric_params: dict[str, tuple[float | None, float | None, float]] = field(default_factory=dict)
    vocab: dict[str, dict[str, int]] = field(default_factory=dict)
    rare_slot: dict[str, int | None] = field(default_factory=dict)
    width: dict[str, int] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        min_count: int = 30,
    ) -> "FeatureEncoder":
        # Fitted statistics only: one row per numeric feature and frequent level, and one for all rare levels.
        params = {r["feature"]: (r["median"], r["mean"], r["scale"]) for r in impute_parameters(rows, numeric).collect()}
        vocab: dict[str, dict[str, int]] = {f: {} for f in categorical}
        rare: dict[str, int | None] = {f: None for f in categorical}
        levels = category_vocabulary(rows, categorical, min_count)
        levels = levels.select("feature", F.when(~F.col("is_rare"), F.col("level")).alias("level"), "is_rare", "slot").distinct()
        for r in levels.collect():
            if r["is_rare"]:
                rare[r["feature"]] = r["slot"]
            else:
                vocab[r["feature"]][r["level"]] = r["slot"]
        width = {f: len(vocab[f]) + (1 if rare[f] is not None else 0) for f in categorical}
        return cls(list(numeric), list(categorical), params, vocab, rare, width)

    def numeric_columns(self) -> list[Column]:
        out = []
        for f in self.numeric:
            median, mean, scale = self.numeric_params[f]
            x = F.coalesce(F.col(f).cast("double"), F.lit(median).cast("double"))
            out.append(((x - F.lit(mean if mean is not None else 0.0)) / F.lit(scale if scale else 1.0)).alias(f"_num_{f}"))
        return out

    def slot_column(self, f: str) -> Column:
        level = F.coalesce(F.col(f).cast("string"), F.lit(MISSING_LEVEL))
        mapping = self.vocab[f]
        if mapping:
            m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
            slot = F.try_element_at(m, level)
        else:
            slot = F.lit(None).cast("int")
        rare = self.rare_slot[f]
        return F.coalesce(slot, F.lit(rare).cast("int")) if rare is not None else slot

    def inputs(self) -> list[Column]:
        """The standardized numeric features, then the slot of each categorical one that has any."""
        return self.numeric_columns() + [self.slot_column(f) for f in self.categorical if self.width[f]]

    def encode(self, df: DataFrame, out: str = "features") -> DataFrame:
        """`df` plus `out`, an array of doubles: the standardized numeric block,
        then one one-hot block per categorical feature."""
        parts = [F.array(*self.numeric_columns())]
        for f in self.categorical:
            n = self.width[f]
            if n == 0:
                continue
            parts.append(one_hot(self.slot_column(f), n))
        return df.withColumn(out, F.concat(*parts))

    def vectorize(self, df: DataFrame, out: str = "features") -> DataFrame:
        """As `encode`, as an ML vector column, sparse where that is smaller."""
        dense = self.encode(df, "_feat_array").withColumn("_feat_array", array_to_vector("_feat_array"))
        # With the size known, the assembler needn't look at a first row, so empty input works.
        sized = VectorSizeHint(inputCol="_feat_array", size=self.size(), handleInvalid="optimistic").transform(dense)
        return VectorAssembler(inputCols=["_feat_array"], outputCol=out).transform(sized).drop("_feat_array")

    def size(self) -> int:
        return len(self.numeric) + sum(self.width.values())

    def slot_names(self) -> list[str]:
        names = list(self.numeric)
        for f in self.categorical:
            inv = {v: k for k, v in self.vocab[f].items()}
            for i in range(self.width[f]):
                names.append(f"{f}={inv.get(i, '<rare>')}")
        return names

    def to_json(self) -> str:
        return json.dumps(
            {
                "numeric": self.numeric,
                "categorical": self.categorical,
                "numeric_params": self.numeric_params,
                "vocab": self.vocab,
                "rare_slot": self.rare_slot,
                "width": self.width,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "FeatureEncoder":
        d = json.loads(text)
        return cls(
            d["numeric"],
            d["categorical"],
            {k: tuple(v) for k, v in d["numeric_params"].items()},
            d["vocab"],
            d["rare_slot"],
            d["width"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "encoder string").coalesce(1).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        return cls.from_json(spark.read.schema("encoder string").json(path).first()[0])


def balanced_weights(rows: DataFrame, label: str = "is_late", out: str = "weight") -> DataFrame:
    """`rows` plus `out` = n / (2 * n_class): each class weighs n / 2 in total."""
    counts = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == 1).alias("_n1"),
        F.count_if(F.col(label) == 0).alias("_n0"),
    )
    j = join_one_row(rows, counts)
    n_c = F.when(F.col(label) == 1, F.col("_n1")).otherwise(F.col("_n0"))
    return j.withColumn(out, F.col("_n") / (2.0 * n_c)).drop("_n", "_n1", "_n0")
