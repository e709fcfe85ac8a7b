"""Class-weighted gradient-boosted trees for large tables.

Each tree follows the gradient of the log loss left by the trees before it. Splits are picked
from sums of weights and gradients by node and bin. With up to `BRANCH_ROWS` training rows,
one task has them all and grows every tree, as a job for each tree level would take far longer
than its work. More rows are spread over tasks, which add up their sums in one job a level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row

from delayscope.operators import forest
from delayscope.operators.forest import BINS, HIGHEST, NODE, Bins, ForestModel, find_leaves, pack_rows
from delayscope.operators.preprocess import FeatureEncoder
from delayscope.session import ensure_checkpointing, stored_table

# The first tree starts from even chances and counts in full, where the gradient is twice the label (-1 or 1).
FIRST_RATE = 0.5
# After so many trees, rows are stored, so that a lost task needn't repeat all of them.
TREES_TO_STORE = 20
# From more tasks on, some of them add up the sums of the others.
TASKS_TO_DRIVER = 64
CANDIDATE = np.dtype([("feature", "i4"), ("column", "u2"), ("low", "u2"), ("high", "u2")])


class BoostedModel(ForestModel):
    """Trees whose leaves add up to half the log odds of lateness."""

    @staticmethod
    def chance(total: np.ndarray, trees: int) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * total))


def leaves(values: np.ndarray, first: int) -> np.ndarray:
    out = np.zeros(len(values), NODE)
    out["late"], out["low"], out["child"] = values, HIGHEST, first + np.arange(len(values))
    return out


def candidates(bins: Bins) -> np.ndarray:
    """Every split there is: by the cuts of each numeric input, then by each slot of the categorical ones."""
    numeric = len(bins.edges)
    found = [(i, i, cut, HIGHEST) for i in range(numeric) for cut in range(BINS - 1)]
    slots = [(numeric + i, slot) for i, width in enumerate(bins.widths) for slot in range(width)]
    return np.array(found + [(numeric + i, column, slot, slot + 1) for i, (column, slot) in enumerate(slots)], CANDIDATE)


def add_up(block: tuple, bins: Bins, weights: tuple[float, float], tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The weights and weighted gradients of a task's rows by node and value of each input. The last
    two numbers are the log loss and the count of the held-out rows."""
    x, late, held, total = block
    sign = np.where(late, 1.0, -1.0)
    loss = 2 * np.logaddexp(0, -2 * sign[held] * total[held]).sum()
    place = np.full(len(tree), -1)
    place[nodes] = np.arange(len(nodes))
    node = place.take(find_leaves(tree, x))
    kept = np.flatnonzero((node >= 0) & ~held)
    x, node, sign, total = x.take(kept, 0), node[kept], sign[kept], total[kept]
    weight = np.where(sign > 0, weights[1], weights[0])
    gradient = weight * 4 * sign / (1 + np.exp(2 * sign * total))
    sums = []
    for column, width in enumerate([BINS] * len(bins.edges) + [w + 1 for w in bins.widths]):
        cell = node * width + x[:, column]
        sums.append(np.stack([np.bincount(cell, v, len(nodes) * width) for v in (weight, gradient)]).reshape(2, -1, width))
    return np.concatenate([np.concatenate(sums, 2).ravel(), [loss, held.sum()]])


def best_splits(bins: Bins, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node the place of its best split among the candidates, the gain (0: none is
    good), and the (weight, gradient) of both sides."""
    numeric = len(bins.edges)
    by_bin = sums[:, :, : numeric * BINS].reshape(2, -1, numeric, BINS)
    total = by_bin[:, :, 0].sum(2)[:, :, None]
    above = total[..., None] - by_bin.cumsum(3)[..., :-1]
    known = np.concatenate([np.arange(w + 1) > 0 for w in bins.widths] or [np.zeros(0, bool)])
    right = np.concatenate([above.reshape(2, len(total[0]), -1), sums[:, :, numeric * BINS :][:, :, known]], 2)
    left = total - right

    def fit(side: np.ndarray) -> np.ndarray:
        return side[1] ** 2 / np.maximum(side[0], 1e-300)

    # A row weighs at least a half, so less is a rounding error of an empty side.
    gain = np.where((left[0] > 0.25) & (right[0] > 0.25), fit(left) + fit(right) - fit(total), 0)
    n, at = np.arange(len(gain)), gain.argmax(1)
    return at, np.where(gain[n, at] > 1e-9, gain[n, at], 0), left[:, n, at].T, right[:, n, at].T


def block_of(packed: list[bytes], bins: Bins, held_below: float) -> tuple:
    """A task's rows as (values, late, held out, sum of the trees so far)."""
    rows = np.frombuffer(b"".join(packed), bins.row)
    return rows["values"].copy(), rows["late"].copy(), rows["id"] < held_below, np.zeros(len(rows))


def followed(block: tuple, tree: np.ndarray) -> tuple:
    return *block[:3], block[3] + tree["late"].take(find_leaves(tree, block[0]))


class TaskRows:
    """Training rows in the task that grows the trees."""

    def __init__(self, block: tuple):
        self.block = block

    def sums(self, *of) -> np.ndarray:
        return add_up(self.block, *of)

    def follow(self, tree: np.ndarray) -> None:
        self.block = followed(self.block, tree)


class SpreadRows:
    """Training rows spread over tasks, one block in each."""

    def __init__(self, blocks: RDD):
        self.blocks, self.before, self.trees = blocks.persist(StorageLevel.MEMORY_AND_DISK), None, 0

    def sums(self, *of) -> np.ndarray:
        found = self.blocks.map(lambda block: add_up(block, *of))
        found = found.treeReduce(np.add, 1 if self.blocks.getNumPartitions() <= TASKS_TO_DRIVER else 2)
        if self.before:
            self.before.unpersist()
        return found

    def follow(self, tree: np.ndarray) -> None:
        self.before, self.trees = self.blocks, self.trees + 1
        self.blocks = self.blocks.map(lambda block: followed(block, tree)).persist(StorageLevel.MEMORY_AND_DISK)
        if self.trees % TREES_TO_STORE == 0:
            self.blocks.checkpoint()


@dataclass(frozen=True)
class Boosting:
    """At most `rounds` trees. Once the log loss of the held-out rows, in which each counts once,
    stops improving, the trees up to the best are kept."""

    bins: Bins
    weights: tuple[float, float]
    rounds: int
    rate: float
    depth: int
    tol: float

    def grow(self, rows: TaskRows | SpreadRows) -> list[tuple]:
        """The trees, in the form that models keep."""
        splits, grown, least = candidates(self.bins), [], math.inf
        while True:
            tree, nodes = leaves(np.zeros(1), 0), np.array([0])
            sums = rows.sums(self.bins, self.weights, tree, nodes)
            loss = sums[-2] / max(sums[-1], 1)
            if len(grown) > 1 and least - loss < self.tol * max(loss, 0.01):
                return grown[:-1]
            least = loss if grown else least
            if len(grown) == self.rounds:
                return grown
            rate, gains = self.rate if grown else FIRST_RATE, np.zeros(self.bins.size)
            for level in range(self.depth):
                if level:
                    sums = rows.sums(self.bins, self.weights, tree, nodes)
                at, gain, left, right = best_splits(self.bins, sums[:-2].reshape(2, len(nodes), -1))
                good = np.flatnonzero(gain)
                if not len(good):
                    break
                first, split = len(tree), splits[at[good]]
                for c in ("column", "low", "high"):
                    tree[c][nodes[good]] = split[c]
                tree["child"][nodes[good]] = first + 2 * np.arange(len(good))
                gains += np.bincount(split["feature"], gain[good], len(gains))
                sides = np.stack([left, right], 1)[good].reshape(-1, 2)
                tree = np.concatenate([tree, leaves(rate * sides[:, 1] / sides[:, 0], first)])
                nodes = first + np.arange(len(sides))
            if len(tree) == 1 and grown:  # nothing is left to learn
                return grown
            grown.append(forest._part(len(grown), -1, tree, gains))
            rows.follow(tree)


def fit_boosting(
    rows: DataFrame, encoder: FeatureEncoder, share: Column, held_below: float, rounds: int, rate: float, depth: int, tol: float
) -> BoostedModel:
    """Boosted trees from rows with the encoder's inputs, `is_late` and the `weight` of its
    class. Rows with a `share` under `held_below` are held out for early stopping."""
    spark = rows.sparkSession
    packed, bins, n, weights = pack_rows(rows, encoder, share)
    boosting = Boosting(bins, weights, rounds, rate, depth, tol)
    if n <= forest.BRANCH_ROWS:

        def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block = block_of([part for batch in batches for part in batch["rows"]], bins, held_below)
            yield pd.DataFrame(boosting.grow(TaskRows(block)), columns=["tree", "node", "nodes", "gains"])

        return BoostedModel(bins, stored_table(packed.repartition(1).mapInPandas(grow, forest._PARTS), "boosting"))

    def join(parts: Iterator[Row]) -> Iterator[tuple]:
        yield block_of([part.rows for part in parts], bins, held_below)

    ensure_checkpointing(spark)
    # Large blocks: each tree level starts all tasks anew.
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(n / forest.BRANCH_ROWS))
    spread = SpreadRows(packed.coalesce(tasks).rdd.mapPartitions(join))
    try:
        return BoostedModel(bins, spark.createDataFrame(boosting.grow(spread), forest._PARTS))
    finally:
        spread.blocks.unpersist()
