"""Exact, reproducible stratified splits and folds.

Each row gets a seeded 64-bit hash of its key; within a class, rows are ranked
by (hash, key), so the assignment depends only on the seed and the keys present
-- never on partitioning, file order or cluster size. The rank is computed in
two levels so that no window ever holds a whole class: the hash's top bits
define 2,048 buckets, a small window over per-bucket counts gives each bucket's
offset, and rows are ranked inside their bucket only. The first
round(test * n_c) ranks of class c form the test side; folds deal the ranks
round-robin, so fold sizes within a class differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 11


def class_ranks(df: DataFrame, key: str, label: str, seed: int, salt: str = "") -> DataFrame:
    """`df` plus `_rank` (0-based rank of the row within its class) and `_n_class`."""
    h = F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(key))
    # An arithmetic shift keeps the hash order: bucket order follows hash order.
    d = df.withColumn("_h", h).withColumn("_bk", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    counts = d.groupBy(label, "_bk").agg(F.count(F.lit(1)).alias("_bc"))
    w_off = Window.partitionBy(label).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    # At most 2 * 2,048 bucket rows: a small window.
    offsets = counts.select(
        label,
        "_bk",
        F.coalesce(F.sum("_bc").over(w_off), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(label)).alias("_n_class"),
    )
    w_in = Window.partitionBy(label, "_bk").orderBy("_h", key)
    ranked = d.join(offsets, [label, "_bk"]).withColumn(
        "_rank", (F.row_number().over(w_in) - 1 + F.col("_off")).cast("long")
    )
    return ranked.drop("_h", "_bk", "_off")


def stratified_split(df: DataFrame, key: str = "order_id", label: str = "is_late", test: float = 0.2, seed: int = 42) -> DataFrame:
    """`df` plus `split` ('train' or 'test'); per class, round(test * n_c) rows go
    to test."""
    r = class_ranks(df, key, label, seed, "split")
    quota = F.floor(F.col("_n_class") * F.lit(float(test)) + F.lit(0.5))
    return r.withColumn("split", F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_rank", "_n_class"
    )


def stratified_folds(df: DataFrame, key: str = "order_id", label: str = "is_late", k: int = 5, seed: int = 42) -> DataFrame:
    """`df` plus `fold` in 1..k, dealt round-robin over each class's hash order."""
    r = class_ranks(df, key, label, seed, "folds")
    return r.withColumn("fold", (F.pmod(F.col("_rank"), F.lit(k)) + 1).cast("int")).drop("_rank", "_n_class")


def split_and_folds(df: DataFrame, key: str = "order_id", label: str = "is_late", test: float = 0.2, k: int = 5, seed: int = 42) -> DataFrame:
    """`split` for every row and `fold` for training rows (null for test rows)."""
    s = stratified_split(df, key, label, test, seed)
    train = stratified_folds(s.where(F.col("split") == "train"), key, label, k, seed)
    test_rows = s.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(test_rows)
