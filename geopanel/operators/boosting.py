"""Boosted regression trees for many labels of the same rows, grown side by side.

Rows stay in blocks on the executors as bin numbers; only sums per bin and the chosen splits move. One Spark job finds the
best splits of one level for every label, so the number of jobs depends on the number of trees and not on that of labels.
Rows that fill a single block have nothing to add up across tasks: one job then grows all trees, the labels side by side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

BLOCK_ROWS = 50_000
KEPT_TREES = 10  # trees after which the residuals are stored again


@dataclass
class Tree:
    """Nodes in heap order: the children of node ``i`` are ``2 i + 1`` (values up to the threshold) and ``2 i + 2``."""

    feature: np.ndarray  # -1 in leaves
    cut: np.ndarray  # the last bin that goes left
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray  # by how much the split lowers the sum of squared errors

    @classmethod
    def empty(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1), np.zeros(n, dtype=np.int64), *(np.zeros(n) for _ in range(3)))

    def leaves(self, x: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The node that each row of ``x`` ends in; ``limits`` are cuts for bins or thresholds for values."""
        node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for _ in range(int(math.log2(len(self.feature) + 1)) - 1):
            feature = self.feature[node]
            node = np.where(feature < 0, node, 2 * node + 1 + (x[rows, feature] > limits[node]))
        return node


@dataclass
class Ensemble:
    """The first tree counts in full, the others by ``rate``."""

    trees: list[Tree]
    rate: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for i, tree in enumerate(self.trees):
            total += (self.rate if i else 1.0) * tree.value[tree.leaves(x, tree.threshold)]
        return total

    def importances(self, n_features: int) -> np.ndarray:
        """Share of each feature in the lowered error; gains of later trees are those of twice the residual."""
        total = np.zeros(n_features)
        for i, tree in enumerate(self.trees):
            inner = tree.feature >= 0
            np.add.at(total, tree.feature[inner], (4.0 if i else 1.0) * tree.gain[inner])
        return total / total.sum() if total.sum() > 0 else total


def _merge(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, which = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return values, np.bincount(which, weights=np.concatenate([a[1], b[1]]))


def thresholds(counted: tuple[np.ndarray, np.ndarray], max_bins: int) -> np.ndarray:
    """Limits between at most ``max_bins`` bins: halfway between all values, or between those nearest to even shares."""
    values, n = counted
    below = np.arange(len(values) - 1)
    if len(values) > max_bins:
        seen = np.cumsum(n)
        below = np.unique(np.searchsorted(seen, seen[-1] * np.arange(1, max_bins) / max_bins))
        below = below[below < len(values) - 1]
    return (values[below] + values[below + 1]) / 2


def _best(sums: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, float, float, float, float]]:
    """Per node: feature, last bin to the left, gain, and the mean of the node and of both sides; feature -1 without a split."""
    out, size = [], np.diff(starts)
    for n, total in sums:
        n_all, s_all = n[: starts[1]].sum(), total[: starts[1]].sum()
        if not n_all:
            out.append((-1, 0, 0.0, 0.0, 0.0, 0.0))
            continue
        n_sum, s_sum = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(total))
        left_n, left_s = (x[1:] - np.repeat(x[starts[:-1]], size) for x in (n_sum, s_sum))
        right_n, right_s = n_all - left_n, s_all - left_s
        real = (left_n > 0.5) & (right_n > 0.5)
        gain = np.where(real, left_s**2 / np.where(real, left_n, 1) + right_s**2 / np.where(real, right_n, 1) - s_all**2 / n_all, 0)
        at = int((gain >= gain.max() * (1 - 1e-9)).argmax())  # the first of equally good splits, whatever the order of sums
        mean = s_all / n_all
        if gain[at] <= 1e-12 * s_all**2 / n_all or gain[at] < 1e-24:
            out.append((-1, 0, 0.0, mean, mean, mean))
            continue
        feature = int(np.searchsorted(starts, at, side="right")) - 1
        out.append((feature, at - int(starts[feature]), float(gain[at]), mean, left_s[at] / left_n[at], right_s[at] / right_n[at]))
    return out


def _sums(bins: np.ndarray, left: np.ndarray, tree: Tree, level: int, starts: np.ndarray) -> np.ndarray:
    """Rows and residuals per node of ``level``, feature and bin."""
    width = int(starts[-1])
    node = tree.leaves(bins, tree.cut) - (2**level - 1)
    sums = np.zeros((2, 2**level * width))
    inside = np.flatnonzero(node >= 0)
    for rows in np.array_split(inside, len(inside) // 5000 + 1):
        at = (bins[rows] + (starts[:-1] + node[rows, None] * width)).ravel()
        sums[0] += np.bincount(at, minlength=sums.shape[1])
        sums[1] += np.bincount(at, weights=np.repeat(left[rows], bins.shape[1]), minlength=sums.shape[1])
    return sums.reshape(2, 2**level, width).swapaxes(0, 1)


def _split(tree: Tree, level: int, found: list[tuple], limits: list[np.ndarray]) -> None:
    """Add what :func:`_best` found for the nodes of ``level``."""
    for node, (feature, cut, gain, mean, left, right) in enumerate(found, 2**level - 1):
        if not level:
            tree.value[0] = mean
        if feature >= 0:
            tree.feature[node], tree.cut[node], tree.gain[node], tree.threshold[node] = feature, cut, gain, limits[feature][cut]
            tree.value[2 * node + 1], tree.value[2 * node + 2] = left, right


def fit_together(train: DataFrame, labels: Sequence[str], n_trees: int, depth: int, rate: float, max_bins: int) -> dict[str, Ensemble]:
    """One ensemble per column of ``labels``, on squared loss, from the vectors in ``features``."""
    spark = train.sparkSession.sparkContext
    n_blocks = max(1, math.ceil(train.count() / BLOCK_ROWS))
    n_groups = min(len(labels), max(1, math.ceil(spark.defaultParallelism / n_blocks)))
    groups = [list(range(g, len(labels), n_groups)) for g in range(n_groups)]

    def stack(rows: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        x, y = [], []
        for row in rows:
            x.append(row[0].toArray())
            y.append(row[1:])
        if x:
            yield np.array(x), np.array(y, dtype=float)

    def values(block: tuple[np.ndarray, np.ndarray]) -> Iterator:
        for i, column in enumerate(block[0].T):
            yield i, np.unique(column, return_counts=True)

    blocks = train.select("features", *labels).rdd.coalesce(n_blocks).mapPartitions(stack).persist(StorageLevel.MEMORY_AND_DISK)
    limits = dict(blocks.flatMap(values).reduceByKey(_merge, n_blocks).mapValues(lambda v: thresholds(v, max_bins)).collect())
    if not limits:
        raise ValueError("there are no rows to fit on")
    limits = [limits[i] for i in range(len(limits))]
    starts = np.append(0, np.cumsum([len(x) + 1 for x in limits]))

    def deal(block: int, parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator:
        for x, y in parts:
            bins = np.array([np.searchsorted(edges, column) for edges, column in zip(limits, x.T, strict=True)]).T.astype(np.min_scalar_type(max_bins))
            for g, members in enumerate(groups):
                yield block * n_groups + g, (bins, y[:, members])

    def learn(trees: list[list[Tree]], first: bool):
        """Take what ``trees`` say off the residuals."""
        def update(part: tuple) -> tuple:
            place, (bins, left) = part
            left = left.copy()
            for i, grown in enumerate(trees):
                for k, label in enumerate(groups[place % n_groups]):
                    tree = grown[label]
                    left[:, k] -= (1.0 if first and not i else rate) * tree.value[tree.leaves(bins, tree.cut)]
            return place, (bins, left)

        return update

    def add_up(growing: list[Tree], level: int):
        def count(part: tuple) -> Iterator:
            place, (bins, left) = part
            for k, label in enumerate(groups[place % n_groups]):
                yield label, _sums(bins, left[:, k], growing[label], level, starts)

        return count

    def grow(part: tuple) -> Iterator[tuple[int, list[Tree]]]:
        """All trees of the labels in a part that holds every row."""
        place, (bins, residuals) = part
        for k, label in enumerate(groups[place % n_groups]):
            left, trees = residuals[:, k].copy(), []
            for _ in range(n_trees):
                tree = Tree.empty(depth)
                for level in range(depth):
                    _split(tree, level, _best(_sums(bins, left, tree, level, starts), starts), limits)
                left -= (rate if trees else 1.0) * tree.value[tree.leaves(bins, tree.cut)]
                trees.append(tree)
            yield label, trees

    state = blocks.mapPartitionsWithIndex(deal).partitionBy(n_blocks * n_groups, lambda place: place)
    if n_blocks == 1:
        grown = dict(state.flatMap(grow).collect())
        blocks.unpersist()
        return {label: Ensemble(grown[i], rate) for i, label in enumerate(labels)}

    state.persist(StorageLevel.MEMORY_AND_DISK)
    old, done, recent = blocks, [], []
    for _ in range(n_trees):
        growing = [Tree.empty(depth) for _ in labels]
        now = state.map(learn(recent, len(done) == len(recent)))
        for level in range(depth):
            sums = now.flatMap(add_up(growing, level))
            sums = sums.reduceByKey(np.add, n_groups)
            for label, found in sums.mapValues(lambda s: _best(s, starts)).collect():
                _split(growing[label], level, found, limits)
            if old is not None:
                old.unpersist()
                old = None
        done.append(growing)
        recent.append(growing)
        if len(recent) == KEPT_TREES:
            old, state = state, state.map(learn(recent, len(done) == len(recent))).persist(StorageLevel.MEMORY_AND_DISK)
            recent = []
    for kept in (old, state):
        if kept is not None:
            kept.unpersist()
    return {label: Ensemble([trees[i] for trees in done], rate) for i, label in enumerate(labels)}
