"""A random forest for categories that take thousands of one-hot slots.

MLlib's trees hold a number for every slot in every training row, some kilobytes
in all.  Here a row keeps only the slot it fills in each categorical column, and
the bin of each numeric one.  All trees grow together, one level in each pass:

* every part of the rows is counted by tree node, feature and bin;
* Spark adds up the counts and picks the best split of each node;
* only the chosen splits reach the driver.

A slot splits a node into rows that fill it and all others; a number splits it at
the edge of a bin.  Each node tries the square root of the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BINS = 32
TALLY = "node long, feature int, bin int, n long, n0 long, n1 long"
# How often a row is drawn into a tree's sample, by 16 random bits: Poisson with mean 1.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int64)


@dataclass(frozen=True)
class Trees:
    """Splits by tree and node; the children of node i are 2i + 1 (left) and 2i + 2."""

    slots: tuple[int, ...]            # number of slots of each categorical column
    edges: tuple[tuple[float, ...], ...]  # upper bin edges of each numeric column
    column: np.ndarray                # column that splits the node, -1 in a leaf
    value: np.ndarray                 # slot, or last bin, that goes left
    share: np.ndarray                 # weighted share of label 1

    def binned(self, columns: pd.DataFrame) -> np.ndarray:
        """Slot or bin of each row in each column."""
        k = len(self.slots)
        found = [columns.iloc[:, i].to_numpy() for i in range(columns.shape[1])]
        return np.stack([*found[:k], *(np.searchsorted(e, x) for e, x in zip(self.edges, found[k:]))], axis=1).astype(np.int32)

    def node_of(self, tree: int, rows: np.ndarray, at: np.ndarray, levels: int) -> np.ndarray:
        """The node that each of the rows ``at`` is in after so many levels, or the leaf where it stopped."""
        column, value, leaf = np.maximum(self.column[tree], 0).astype(np.int64), self.value[tree], self.column[tree] < 0
        # A row goes left from ``lowest`` to ``value``, and stays in a leaf.
        lowest = np.where(column < len(self.slots), value, 0)
        left = np.where(leaf, np.arange(len(leaf)), 2 * np.arange(len(leaf)) + 1)
        lowest[leaf], value = 0, np.where(leaf, np.iinfo(np.int32).max, value)
        flat, first = rows.ravel(), at * rows.shape[1]
        node = np.zeros(len(at), np.int64)
        for _ in range(levels):
            x = flat[first + column[node]]
            node = left[node] + ((x < lowest[node]) | (x > value[node]))
        return node

    def probability(self, columns: pd.DataFrame) -> np.ndarray:
        """Mean over the trees of the share of label 1 in each row's leaf."""
        rows, levels = self.binned(columns), int(math.log2(self.column.shape[1] + 1)) - 1
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for tree in range(len(self.column)):
            total += self.share[tree][self.node_of(tree, rows, every, levels)]
        return total / len(self.column)


def draws(key: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often the tree's bootstrap sample holds each row; the same in every pass."""
    x = key.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return DRAWS[(x >> np.uint64(48)).astype(np.int64)]


def tally(trees: Trees, level: int, growing: np.ndarray, seed: int, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of rows, and of draws by label, for the features that each growing node tries.

    Feature -1 stands for the whole node.  Slots are counted where a row fills them, in bin 0.
    """
    table = pd.concat(list(parts) or [pd.DataFrame()])
    if table.empty:
        return
    key, label, rows = table["key"].to_numpy(), table["label"].to_numpy(), trees.binned(table.drop(columns=["key", "label"]))
    k, nodes = len(trees.slots), growing.shape[1]
    starts = np.cumsum([0, *trees.slots])
    features, numbers = int(starts[-1]) + len(trees.edges), int(starts[-1])
    tried = math.ceil(math.sqrt(features))
    slots = [rows[:, i] + starts[i].astype(np.int32) for i in range(k)]
    first = 2 ** level - 1
    for tree in range(len(growing)):
        drawn = draws(key, tree, seed)
        at = np.flatnonzero(drawn)
        node = trees.node_of(tree, rows, at, level)
        kept = np.flatnonzero(growing[tree][node])
        at, node = at[kept], node[kept] - first
        # The features stand in a random order; each node of the level tries the next few, around the circle.
        order = np.random.default_rng([seed, level, tree]).permutation(features).astype(np.int32)
        start = (np.arange(first + 1) * tried % features).astype(np.int32)
        begin, found = start[node], []
        for slot in slots:
            feature = slot[at]
            place = order[feature] - begin
            row = np.flatnonzero(((place >= 0) & (place < tried)) | (place < tried - features))
            found.append((row, (node[row] * features + feature[row]) * BINS))
        tries = (order[numbers:] - start[:, None]) % features < tried
        some = np.flatnonzero(tries.any(axis=1)[node])
        row, column = np.nonzero(tries[node[some]])
        row = some[row]
        found.append((row, (node[row] * features + numbers + column) * BINS + rows[at[row], k + column]))
        row, code = (np.concatenate(x) for x in zip(*found))
        code, group = np.unique(code, return_inverse=True)
        whole = np.flatnonzero(np.bincount(node, minlength=first + 1))
        times = drawn[at]
        ones = times * label[at]

        def counted(weights: np.ndarray | None, of_row: np.ndarray | None) -> np.ndarray:
            return np.concatenate([np.bincount(node, weights, first + 1)[whole], np.bincount(group, of_row, len(code))])

        n, n_drawn, n1 = counted(None, None), counted(times, times[row]), counted(ones, ones[row])
        yield pd.DataFrame({
            "node": tree * nodes + first + np.concatenate([whole, code // (features * BINS)]),
            "feature": np.concatenate([np.full(len(whole), -1), code // BINS % features]),
            "bin": np.concatenate([np.zeros(len(whole), np.int64), code % BINS]), "n": n, "n0": n_drawn - n1, "n1": n1,
        }).astype("int64")


def best_splits(tallies: DataFrame, weights: tuple[float, float], least: int) -> DataFrame:
    """Per node its share of label 1 and the split that lowers Gini impurity most, null without any."""
    def weighted(n0: Column, n1: Column) -> tuple[Column, Column]:
        return n0 * F.lit(weights[0]), n1 * F.lit(weights[1])

    def impurity(n0: Column, n1: Column) -> Column:
        a, b = weighted(n0, n1)
        return F.when(a + b > 0, a * b / (a + b)).otherwise(0.0)

    counts = ("n", "n0", "n1")
    sums = tallies.repartition("node").groupBy("node", "feature", "bin").agg(*[F.sum(c).alias(c) for c in counts])
    upto, node = Window.partitionBy("node", "feature").orderBy("bin"), Window.partitionBy("node")
    sides = sums.select("node", "feature", "bin", *[F.sum(c).over(upto).alias(c) for c in counts],
                        *[F.max(F.when(F.col("feature") < 0, F.col(c))).over(node).alias(f"all_{c}") for c in counts])
    rest = {c: F.col(f"all_{c}") - F.col(c) for c in counts}
    before = impurity(F.col("all_n0"), F.col("all_n1"))
    gain = before - impurity(F.col("n0"), F.col("n1")) - impurity(rest["n0"], rest["n1"])
    fits = (F.col("feature") >= 0) & (F.col("n") >= least) & (rest["n"] >= least) & (gain > before * 1e-9)

    def share(n0: Column, n1: Column) -> Column:
        a, b = weighted(n0, n1)
        return F.when(a + b > 0, b / (a + b)).otherwise(0.0)

    return sides.groupBy("node").agg(
        F.max(share(F.col("all_n0"), F.col("all_n1"))).alias("share"),
        F.max(F.when(fits, F.struct(gain.alias("gain"), "feature", "bin", share(F.col("n0"), F.col("n1")).alias("left"),
                                    share(rest["n0"], rest["n1"]).alias("right")))).alias("split"))


def grow_forest(rows: DataFrame, slots: list[int], numeric: list[str], weights: tuple[float, float], trees: int, depth: int,
                least: int, seed: int) -> Trees:
    """Trees for ``rows``: key (a hash), label (0 or 1), one column of slot numbers for each of ``slots``, then the numbers.

    Trees are at most ``depth`` deep, with at least ``least`` different rows in a leaf.
    """
    quantiles = rows.approxQuantile(numeric, [i / BINS for i in range(1, BINS)], 0.001)
    nodes, k = 2 ** (depth + 1) - 1, len(slots)
    grown = Trees(tuple(slots), tuple(tuple(sorted(set(q))) for q in quantiles), np.full((trees, nodes), -1, np.int16),
                  np.zeros((trees, nodes), np.int32), np.zeros((trees, nodes)))
    starts = np.cumsum([0, *slots])
    growing = np.zeros((trees, nodes), bool)
    growing[:, 0] = True
    for level in range(depth):
        def count(parts, level=level, growing=growing):
            return tally(grown, level, growing, seed, parts)

        growing = np.zeros((trees, nodes), bool)
        for found in best_splits(rows.mapInPandas(count, TALLY), weights, least).collect():
            tree, node = divmod(found["node"], nodes)
            grown.share[tree, node] = found["share"]
            if split := found["split"]:
                number = split["feature"] >= starts[-1]
                column = k + split["feature"] - starts[-1] if number else np.searchsorted(starts, split["feature"], "right") - 1
                grown.column[tree, node] = column
                grown.value[tree, node] = split["bin"] if number else split["feature"] - starts[column]
                for child, share in ((2 * node + 1, split["left"]), (2 * node + 2, split["right"])):
                    grown.share[tree, child] = share
                    growing[tree, child] = 0 < share < 1
        if not growing.any():
            break
    return grown


def write_trees(spark: SparkSession, trees: Trees, path: str) -> None:
    """Writes the trees, one row each, in place of earlier ones."""
    rows = [(i, list(trees.slots), [list(e) for e in trees.edges], c.tolist(), v.tolist(), s.tolist())
            for i, (c, v, s) in enumerate(zip(trees.column, trees.value, trees.share))]
    spark.createDataFrame(rows, "tree int, slots array<int>, edges array<array<double>>, column array<int>, value array<int>, "
                                "share array<double>").write.mode("overwrite").parquet(path)


def read_trees(spark: SparkSession, path: str) -> Trees:
    rows = spark.read.parquet(path).orderBy("tree").collect()
    return Trees(tuple(rows[0]["slots"]), tuple(map(tuple, rows[0]["edges"])), np.array([r["column"] for r in rows], np.int16),
                 np.array([r["value"] for r in rows], np.int32), np.array([r["share"] for r in rows]))
