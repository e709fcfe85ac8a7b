"""Exact top-k search by inner product with pivot-table elimination.

Every vector's distances to a set of pivots are computed once and stored beside it.
By the triangle inequality, the largest difference between a query's and a
candidate's pivot distances is a lower bound of their distance, and so bounds their
inner product from above. Candidates are scored in the order of that bound, until
no remaining one can enter the top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.llm.tables import corpus_table, stored

PIVOTS = 32
PIVOT_SAMPLE = 4096
#: Queries that scan the table together; their vectors are broadcast, so this bounds what a pass sends.
QUERY_BLOCK = 8192
_STEP = 256


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other, each the farthest from those before it."""
    if not len(sample):
        return sample
    chosen = [0]
    far = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


class TopK:
    """The best k scores of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, k: int):
        self.ids, self.vectors, self.distances, self.k = ids, vectors, distances, k
        self.square = (vectors.astype(float) ** 2).sum(1)
        self.scores = [np.zeros(0, np.int64)] * len(ids)
        self.found = [np.zeros(0, np.int64)] * len(ids)

    def add(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        square = (vectors.astype(float) ** 2).sum(1)
        for q in range(len(self.ids)):
            apart = np.abs(distances - self.distances[q]).max(1)
            # Rounding in the distances is far below one unit of the integer score for all but huge vectors.
            bound = (self.square[q] + square - apart**2) / 2
            bound += 1 + 1e-6 * (self.square[q] + square)
            least = self.scores[q][-1] if len(self.scores[q]) == self.k else -np.inf
            left = np.flatnonzero((bound >= least) & (ids != self.ids[q]))
            left = left[np.argsort(-bound[left])]
            for low in range(0, len(left), _STEP):
                if len(self.scores[q]) == self.k and bound[left[low]] < self.scores[q][-1]:
                    break
                at = left[low : low + _STEP]
                scores = np.concatenate((self.scores[q], vectors[at] @ self.vectors[q]))
                found = np.concatenate((self.found[q], ids[at]))
                best = np.lexsort((found, -scores))[: self.k]
                self.scores[q], self.found[q] = scores[best], found[best]


def pivot_table(vectors: DataFrame, scale: int = 256, pivots: int = PIVOTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The usable vectors as integers floor(scale * x) with their pivot distances:
    (id, vector, distances). Null ids and vectors that are null or empty or hold null
    or non-finite components take no part; vectors of different lengths are an error."""
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(v))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0)).where(usable)
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have different lengths, from {shortest} to {longest}")
    sample = rows.orderBy(F.xxhash64("id", "vector")).limit(PIVOT_SAMPLE).select("vector").collect()
    chosen = choose_pivots(np.array([r.vector for r in sample], float), pivots)

    def work(batches):
        for batch in batches:
            if batch.num_rows:
                distances = pivot_distances(_matrix(batch.column(1)).astype(float), chosen)
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(distances)], ["id", "vector", "distances"])

    return stored(rows.mapInArrow(work, "id bigint, vector array<bigint>, distances array<double>"), "pivot-table")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For every query id its k highest integer inner products over all other ids:
    (query_id, rank, id, score), ties to the smaller id, fewer if there are fewer.

    `is_query` chooses the queries by the id column. Repeated rows of a query ask
    once; other repeated rows are candidates each. Scores are 64-bit integers.
    The queries pass over the table in blocks of bounded size."""
    table = pivot_table(vectors, scale, id_col=id_col, vector_col=vector_col)
    queries = table.withColumnRenamed("id", id_col).where(is_query).dropDuplicates([id_col])
    blocks = -(-queries.count() // QUERY_BLOCK)
    context, parts = table.sparkSession.sparkContext, []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64(id_col), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        sent = context.broadcast(tuple(np.array(c) for c in zip(*rows, strict=True)))

        def work(batches, sent=sent):
            best = TopK(*sent.value, k)
            for batch in batches:
                if batch.num_rows:
                    best.add(np.asarray(batch.column(0)), _matrix(batch.column(1)), _matrix(batch.column(2)))
            counts = [len(f) for f in best.found]
            if sum(counts):
                columns = np.repeat(best.ids, counts), np.concatenate(best.found), np.concatenate(best.scores)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

        parts.append(stored(table.mapInArrow(work, "query_id bigint, id bigint, score bigint"), "top-k"))
        sent.destroy()
    found = parts[0] if parts else table.sparkSession.createDataFrame([], "query_id bigint, id bigint, score bigint")
    for part in parts[1:]:
        found = found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings."""
    return exact_top_k(corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
