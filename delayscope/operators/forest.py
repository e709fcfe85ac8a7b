"""A class-weighted random forest for large tables.

A tree grows level by level. Nodes with many rows are split by counts that all tasks
add up; as soon as a node is small enough, its rows move to one task, which grows
the rest of that branch. So no task holds more than `BRANCH_ROWS` rows of a node, and deep
trees don't need a job for each of their levels.

Numeric inputs are cut into 32 bins at their quantiles, categories are compared one by one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators.preprocess import FeatureEncoder
from delayscope.session import stored_table

BINS = 32
BRANCH_ROWS = 200_000
# Trees that share one copy of a small training set.
TREES_TOGETHER = 10
# Rows with low < value <= high in the node's column go to the second of its children. A leaf
# is its own child, so that rows stay in it.
NODE = np.dtype([("column", "u2"), ("low", "u2"), ("high", "u2"), ("child", "i4"), ("late", "f4")])
SPLIT = np.dtype([("feature", "i4"), ("column", "u2"), ("low", "u2"), ("high", "u2"), ("gain", "f8"), ("left", "f8", 2), ("total", "f8", 2)])
HIGHEST = 2**16 - 1
_DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7]))


@dataclass(frozen=True)
class Bins:
    """How encoded rows become small whole numbers: upper bin edges of each numeric input and the
    number of slots of each categorical one."""

    edges: list[list[float]]
    widths: list[int]

    @property
    def size(self) -> int:
        return len(self.edges) + sum(self.widths)

    @property
    def row(self) -> np.dtype:
        # Slot 0 stands for a category that the encoder doesn't know.
        value = "u1" if max(self.widths, default=0) < 256 else "u2"
        return np.dtype([("values", value, (len(self.edges) + len(self.widths),)), ("late", "?"), ("id", "u4")])

    def pack(self, inputs: pd.DataFrame) -> np.ndarray:
        out = np.zeros(len(inputs), self.row)
        for i, edges in enumerate(self.edges):
            out["values"][:, i] = np.searchsorted(edges, inputs.iloc[:, i].to_numpy("f8"))
        for i in range(len(self.edges), len(self.edges) + len(self.widths)):
            out["values"][:, i] = inputs.iloc[:, i].fillna(-1).to_numpy("i8") + 1
        return out


@dataclass(frozen=True)
class Growth:
    """What all trees have in common."""

    bins: Bins
    weights: tuple[float, float]
    min_leaf: int
    max_depth: int
    seed: int

    def draws(self, ids: np.ndarray, tree: int) -> np.ndarray:
        """How often each row is drawn for a tree (Poisson, mean 1): always the same for the same row."""
        x = ids.astype("u8") + np.uint64((self.seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return np.searchsorted(_DRAWS, (x >> np.uint64(11)) / 2.0**53).astype("f8")

    def tried(self, nodes: int, *seed: int) -> np.ndarray:
        """The features tried at each node: a square-root share."""
        n = int(np.ceil(np.sqrt(self.bins.size)))
        order = np.random.default_rng([self.seed, *seed]).random((nodes, self.bins.size), "f4")
        return np.argpartition(order, n - 1, axis=1)[:, :n]

    def leaves(self, counts: np.ndarray, first: int) -> np.ndarray:
        """Nodes without children from their (rows, late rows)."""
        out = np.zeros(len(counts), NODE)
        late, punctual = counts[:, 1] * self.weights[1], (counts[:, 0] - counts[:, 1]) * self.weights[0]
        out["late"] = late / np.maximum(late + punctual, 1e-300)
        out["low"], out["child"] = HIGHEST, first + np.arange(len(counts))
        return out

    def divisible(self, counts: np.ndarray) -> np.ndarray:
        return (counts[:, 0] >= 2 * self.min_leaf) & (counts[:, 1] > 0) & (counts[:, 1] < counts[:, 0])

    def purity(self, rows: np.ndarray, late: np.ndarray) -> np.ndarray:
        a, b = late * self.weights[1], (rows - late) * self.weights[0]
        return (a * a + b * b) / np.maximum(a + b, 1e-300)

    def count(self, x: np.ndarray, node: np.ndarray, draws: np.ndarray, late: np.ndarray, tried: np.ndarray) -> list[np.ndarray]:
        """The drawn rows and late rows of each node: in all, by category, and by bin of each
        numeric feature tried at the node."""
        n, late_at, late_draws = len(tried), np.flatnonzero(late), draws * late

        def by(cell: np.ndarray, width: int) -> np.ndarray:
            late_rows = np.bincount(cell[late_at], draws[late_at], n * width)
            return np.stack([np.bincount(cell, draws, n * width), late_rows]).reshape(2, n, width)

        numeric, flat = len(self.bins.edges), x.ravel()
        slots = [by(node * (w + 1) + x[:, numeric + i], w + 1)[:, :, 1:] for i, w in enumerate(self.bins.widths)]
        bins = []
        for nodes, features in self.numeric_tries(tried):
            place, start = np.full(n, -1), np.zeros(n, "i8")
            place[nodes], start[nodes] = np.arange(len(nodes)) * BINS, features
            at = np.flatnonzero(place.take(node) >= 0)
            of = node.take(at)
            cell = flat.take(start.take(of) + at * x.shape[1]) + place.take(of)
            size = len(nodes) * BINS
            bins.append(np.stack([np.bincount(cell, w.take(at), size) for w in (draws, late_draws)]).reshape(2, -1, BINS))
        return [by(node, 1), np.concatenate([np.zeros((2, n, 0)), *slots], 2), np.concatenate([np.zeros((2, 0, BINS)), *bins], 1)]

    def numeric_tries(self, tried: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(nodes, features) of the first numeric feature tried at each node, of the second and so on."""
        node, at = np.nonzero(tried < len(self.bins.edges))
        turn = np.arange(len(node)) - np.searchsorted(node, node)
        return [(node[turn == i], tried[node, at][turn == i]) for i in range(turn.max(initial=-1) + 1)]

    def best_splits(self, tried: np.ndarray, counts: list[np.ndarray]) -> np.ndarray:
        """The split of each node with the highest Gini gain (0: none is good)."""
        total, slots, bins = counts
        numeric = len(self.bins.edges)

        def rated(nodes: np.ndarray, features: np.ndarray, left: np.ndarray) -> np.ndarray:
            """The best of the left sides (rows and late rows by split and cut) of each split."""
            everything = total[:, nodes]
            right = everything - left
            gain = self.purity(*left) + self.purity(*right) - self.purity(*everything)
            gain[(left[0] < self.min_leaf) | (right[0] < self.min_leaf) | (gain < 1e-9)] = 0
            out, n, at = np.zeros(len(nodes), SPLIT), np.arange(len(nodes)), gain.argmax(1)
            out["feature"], out["gain"], out["low"] = features, gain[n, at], at
            out["left"], out["total"] = left[:, n, at].T, everything[:, :, 0].T
            return out

        pairs = self.numeric_tries(tried)
        number_nodes, features = (np.concatenate([np.zeros(0, "i8"), *p]) for p in (zip(*pairs) if pairs else ((), ())))
        by_number = rated(number_nodes, features, bins.cumsum(2))
        by_number["column"], by_number["high"] = features, HIGHEST
        slot_nodes, at = np.nonzero(tried >= numeric)
        features = tried[slot_nodes, at]
        by_slot = rated(slot_nodes, features, (total[:, slot_nodes, 0] - slots[:, slot_nodes, features - numeric])[:, :, None])
        column = np.repeat(np.arange(len(self.bins.widths)), self.bins.widths)[features - numeric]
        slot = features - numeric - np.cumsum([0, *self.bins.widths])[column]
        by_slot["column"], by_slot["low"], by_slot["high"] = numeric + column, slot, slot + 1
        nodes, splits = np.concatenate([number_nodes, slot_nodes]), np.concatenate([by_number, by_slot])
        order = np.lexsort((splits["feature"], splits["gain"], nodes))
        return splits[order[np.searchsorted(nodes[order], np.arange(len(tried)), "right") - 1]]


def goes_right(nodes: np.ndarray, node: np.ndarray, x: np.ndarray) -> np.ndarray:
    value = x.ravel().take(nodes["column"].astype("i8").take(node) + np.arange(len(x)) * x.shape[1])
    return (value > nodes["low"].take(node)) & (value <= nodes["high"].take(node))


def grow_branch(growth: Growth, x: np.ndarray, late: np.ndarray, draws: np.ndarray, depth: int, *seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes below (and with) one node, from its rows, and the gain by each feature."""
    kept = np.flatnonzero(draws)
    x, draws, late, node = x.take(kept, 0), draws[kept], late[kept], np.zeros(len(kept), "i8")
    total = np.array([[draws.sum(), draws[late].sum()]])
    levels, first, gains = [growth.leaves(total, 0)], 1, np.zeros(growth.bins.size)
    still_open = np.flatnonzero(growth.divisible(total))
    while len(still_open) and depth < growth.max_depth:
        tried = growth.tried(len(still_open), *seed, depth)
        splits = growth.best_splits(tried, growth.count(x, node, draws, late, tried))
        good = np.flatnonzero(splits["gain"])
        gains += np.bincount(splits["feature"], splits["gain"], len(gains))
        children = np.stack([splits["left"], splits["total"] - splits["left"]], 1)[good].reshape(-1, 2)
        for c in ("column", "low", "high"):
            levels[-1][c][still_open[good]] = splits[c][good]
        levels[-1]["child"][still_open[good]] = first + 2 * np.arange(len(good))
        levels.append(growth.leaves(children, first))
        first += len(children)
        # Rows go on to the children that can be split, the others are done.
        still_open = np.flatnonzero(growth.divisible(children))
        place = np.full(len(children) + 2, -1)
        place[still_open] = np.arange(len(still_open))
        below = np.full(len(splits), len(children))
        below[good] = 2 * np.arange(len(good))
        node = place.take(below.take(node) + goes_right(splits, node, x))
        # In order of their nodes, rows are read faster.
        kept = np.argsort(node.astype("i2") if len(still_open) < 2**15 else node, kind="stable")[np.count_nonzero(node < 0) :]
        x, node, draws, late = x.take(kept, 0), node[kept], draws[kept], late[kept]
        depth += 1
    return np.concatenate(levels), gains


def find_leaves(tree: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The leaf that each row comes to."""
    child = tree["child"].astype("i8")
    found, rows, node = np.zeros(len(x), "i8"), np.arange(len(x)), np.zeros(len(x), "i8")
    while len(rows):
        below = child.take(node) + goes_right(tree, node, x)
        moved = np.flatnonzero(below != node)
        if len(moved) < 0.7 * len(rows):
            found[rows] = below
            x, rows, below = x.take(moved, 0), rows[moved], below[moved]
        node = below
    return found


def graft(tree: np.ndarray, node: int, branch: np.ndarray) -> np.ndarray:
    """`tree` with the leaf `node` replaced by a branch."""
    branch = branch.copy()
    branch["child"] = np.where(branch["child"] == 0, node, branch["child"] + len(tree) - 1)
    tree[node] = branch[0]
    return np.concatenate([tree, branch[1:]])


@dataclass
class ForestModel:
    """Trees as a table of parts: the top of a tree (node -1) and the branches that replace its leaves."""

    bins: Bins
    parts: DataFrame

    @cached_property
    def _trees(self) -> tuple[list[np.ndarray], np.ndarray]:
        trees, gains = {}, {}
        for tree, node, nodes, gain in self.parts.orderBy("tree", "node").toPandas().itertuples(index=False):
            nodes = np.frombuffer(nodes, NODE)
            trees[tree] = nodes if node < 0 else graft(trees[tree].copy(), node, nodes)
            gains[tree] = gains.get(tree, 0) + np.frombuffer(gain)
        shares = sum(g / max(g.sum(), 1e-300) for g in gains.values())
        return list(trees.values()), shares / max(shares.sum(), 1e-300)

    @cached_property
    def _shared(self):
        return self.parts.sparkSession.sparkContext.broadcast((self.bins, self._trees[0]))

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the Gini gain, averaged over the trees."""
        return DenseVector(self._trees[1])

    @staticmethod
    def chance(total: np.ndarray, trees: int) -> np.ndarray:
        """The mean late share, from the sum over all trees."""
        return total / trees

    def late_probability(self, inputs: list[Column]) -> Column:
        """The chance of lateness by the leaves that a row comes to."""
        shared, chance = self._shared, self.chance

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            bins, trees = shared.value
            for batch in batches:
                x, total = bins.pack(batch)["values"].copy(), np.zeros(len(batch))
                for tree in trees:
                    total += tree["late"][find_leaves(tree, x)]
                yield pd.Series(chance(total, len(trees)))

        return probability(F.struct(*inputs))

    def save(self, path: str) -> None:
        self.parts.write.parquet(os.path.join(path, "trees"))
        bins = [(json.dumps(asdict(self.bins)),)]
        self.parts.sparkSession.createDataFrame(bins, "bins string").coalesce(1).write.json(os.path.join(path, "bins"))

    @classmethod
    def load(cls, path: str) -> "ForestModel":
        spark = SparkSession.active()
        bins = json.loads(spark.read.schema("bins string").json(os.path.join(path, "bins")).first()[0])
        return cls(Bins(**bins), spark.read.schema(_PARTS).parquet(os.path.join(path, "trees")))


_PARTS = "tree int, node int, nodes binary, gains binary"


def _part(tree: int, node: int, nodes: np.ndarray, gains: np.ndarray) -> tuple:
    return int(tree), int(node), nodes.tobytes(), gains.tobytes()


def _joined(growth: Growth, batches: Iterator[pd.DataFrame]) -> np.ndarray:
    """The packed rows of all batches."""
    return np.frombuffer(b"".join(rows for batch in batches for rows in batch["rows"]), growth.bins.row)


def pack_rows(rows: DataFrame, encoder: FeatureEncoder, id: Column) -> tuple[DataFrame, Bins, int, tuple[float, float]]:
    """Rows with the encoder's inputs, `is_late` and the `weight` of its class in packed form, each
    with a number of its own; then their bins, their count and the weights of both classes."""
    inputs = encoder.inputs()
    numeric = len(encoder.numeric)
    coded = rows.select(*(c.alias(f"_{i}") for i, c in enumerate(inputs)), "is_late", "weight", id.alias("id"))
    shares = [i / BINS for i in range(1, BINS)]
    found = coded.agg(
        *(F.percentile_approx(f"_{i}", shares, 5000) for i in range(numeric)),
        F.count("*"),
        *(F.coalesce(F.max(F.when(F.col("is_late") == late, F.col("weight"))), F.lit(1.0)) for late in (0, 1)),
    ).first()
    bins = Bins([sorted(set(edges or [])) for edges in found[:numeric]], [w for w in encoder.width.values() if w])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = bins.pack(batch)
            packed["late"], packed["id"] = batch["is_late"] == 1, batch["id"].to_numpy().astype("u4")
            yield pd.DataFrame({"rows": [packed.tobytes()]})

    return coded.mapInPandas(pack, "rows binary"), bins, found[-3], (found[-2], found[-1])


def fit_forest(rows: DataFrame, encoder: FeatureEncoder, trees: int, min_leaf: int, max_depth: int, seed: int, key: str) -> ForestModel:
    """A forest of `trees` trees from rows with the encoder's inputs, `is_late` and the `weight` of its class."""
    packed, bins, n, weights = pack_rows(rows, encoder, F.xxhash64(key))
    growth = Growth(bins, weights, min_leaf, max_depth, seed)
    packed = packed.persist()
    try:
        parts = whole_trees(packed, growth, trees) if n <= BRANCH_ROWS else split_trees(packed, growth, trees, n)
        return ForestModel(bins, stored_table(parts, "forest"))
    finally:
        packed.unpersist()


def whole_trees(packed: DataFrame, growth: Growth, trees: int) -> DataFrame:
    """Trees from a training set of at most `BRANCH_ROWS` rows: each task grows a few."""
    tasks = -(-trees // TREES_TOGETHER)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if not batches:
            return
        rows, first = _joined(growth, batches), int(batches[0]["task"].iloc[0]) * TREES_TOGETHER
        x = rows["values"].copy()
        for tree in range(first, min(first + TREES_TOGETHER, trees)):
            grown = grow_branch(growth, x, rows["late"], growth.draws(rows["id"], tree), 0, tree, 0)
            yield pd.DataFrame([_part(tree, -1, *grown)], columns=["tree", "node", "nodes", "gains"])

    copies = packed.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), "rows")
    return copies.repartitionById(tasks, "task").mapInPandas(grow, _PARTS)


def split_trees(packed: DataFrame, growth: Growth, trees: int, n: int) -> DataFrame:
    """Trees from a larger training set: all tasks count for the nodes with many rows, then
    each smaller node's rows move to one task."""
    spark = packed.sparkSession
    tops = [growth.leaves(np.array([[n, 0]]), 0) for _ in range(trees)]
    gains = np.zeros((trees, growth.bins.size))
    wide, branches, depth = {tree: np.array([0]) for tree in range(trees)}, {}, 0
    while wide and depth < growth.max_depth:
        ready = {}
        for tree, found in split_wide_nodes(packed, growth, tops, wide, depth).toLocalIterator():
            for node, s in zip(wide[tree], np.frombuffer(found, SPLIT)):
                if not s["gain"]:
                    continue
                top, children = tops[tree], np.stack([s["left"], s["total"] - s["left"]])
                top[node] = (s["column"], s["low"], s["high"], len(top), top[node]["late"])
                tops[tree] = np.concatenate([top, growth.leaves(children, len(top))])
                gains[tree, s["feature"]] += s["gain"]
                for i in np.flatnonzero(growth.divisible(children)):
                    goal = ready if children[i, 0] > BRANCH_ROWS else branches
                    goal.setdefault(tree, {})[len(top) + int(i)] = depth + 1
        wide, depth = {tree: np.array(list(nodes)) for tree, nodes in ready.items()}, depth + 1
    shared = spark.sparkContext.broadcast((tops, branches))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tops, branches = shared.value
        rows = _joined(growth, batches)
        x = rows["values"].copy()
        for tree, nodes in branches.items():
            drawn = np.flatnonzero(growth.draws(rows["id"], tree))
            leaves = find_leaves(tops[tree], x)[drawn]
            dealt = [(tree, node, level, rows[drawn[leaves == node]].tobytes()) for node, level in nodes.items()]
            yield pd.DataFrame(dealt, columns=["tree", "node", "depth", "rows"])

    def grow(branch: pd.DataFrame) -> pd.DataFrame:
        tree, node, depth = (int(branch[c].iloc[0]) for c in ("tree", "node", "depth"))
        rows = _joined(growth, [branch])
        grown = grow_branch(growth, rows["values"].copy(), rows["late"], growth.draws(rows["id"], tree), depth, tree, node)
        return pd.DataFrame([_part(tree, node, *grown)], columns=["tree", "node", "nodes", "gains"])

    dealt = packed.mapInPandas(deal, "tree int, node int, depth int, rows binary")
    first = spark.createDataFrame([_part(tree, -1, top, gains[tree]) for tree, top in enumerate(tops)], _PARTS)
    return first.unionAll(dealt.groupBy("tree", "node").applyInPandas(grow, _PARTS))


def split_wide_nodes(packed: DataFrame, growth: Growth, tops: list[np.ndarray], wide: dict[int, np.ndarray], depth: int) -> DataFrame:
    """The best split of each node in `wide` (tree: nodes), from counts that every task adds to."""
    shared = packed.sparkSession.sparkContext.broadcast((tops, wide))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tops, wide = shared.value
        rows = _joined(growth, batches)
        x = rows["values"].copy()
        for tree, nodes in wide.items():
            place = np.full(len(tops[tree]), -1)
            place[nodes] = np.arange(len(nodes))
            draws, node = growth.draws(rows["id"], tree), place[find_leaves(tops[tree], x)]
            row = np.flatnonzero((draws > 0) & (node >= 0))
            counts = growth.count(x.take(row, 0), node[row], draws[row], rows["late"][row], growth.tried(len(nodes), tree, 0, depth))
            yield pd.DataFrame({"tree": [tree]} | {f"c{i}": [c.tobytes()] for i, c in enumerate(counts)})

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree = int(parts["tree"].iloc[0])
        n = len(shared.value[1][tree])
        counts = [sum(np.frombuffer(c) for c in parts[f"c{i}"]) for i in range(3)]
        counts = [c.reshape(shape) for c, shape in zip(counts, [(2, n, 1), (2, n, sum(growth.bins.widths)), (2, -1, BINS)])]
        splits = growth.best_splits(growth.tried(n, tree, 0, depth), counts)
        return pd.DataFrame({"tree": [tree], "splits": [splits.tobytes()]})

    counts = packed.mapInPandas(count, "tree int, c0 binary, c1 binary, c2 binary")
    return counts.groupBy("tree").applyInPandas(choose, "tree int, splits binary")
