"""Connected components of large graphs by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.tables import stored


def _onto_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Join each node's neighbours to the smallest of them and the node itself:
    the larger neighbours (upward), or the smaller ones and the node."""
    if upward:
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        out = around.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        out = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.toDF("a", "b"))
    return out.where(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge in `edges` (a, b); the root is the
    smallest node of its component. Each step is a few joins on stored tables, and
    the number of steps grows with the logarithm of the graph's size."""
    edges = edges.toDF("a", "b").where(F.col("a") != F.col("b"))
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        edges = stored(_onto_smallest(_onto_smallest(edges, True), False), "edges")
    return edges.unionAll(edges.select("b", "b").distinct()).toDF("node", "root")
