"""Elastic-net fits and backward elimination of features, from one table of product sums.

The objective is ``(1/2n) * sum(residual^2) + alpha * rho * |w|_1 + alpha * (1 - rho) / 2 * |w|^2`` with an unpenalised
intercept. It depends on the rows only through sums of products of two columns. These are added up once per fold, in one
pass over the rows. Everything after that, any number of penalties, folds and feature subsets, works on tables as wide as
the design, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.functions.names import c


def contiguous_folds(df: DataFrame, groups: Sequence[str], order: str, k: int = 5) -> DataFrame:
    """``df`` with ``fold`` 0..k-1 over rows ordered by ``(*groups, order)``, in contiguous blocks.

    The first ``n mod k`` folds get one extra row. A row's position is the number of rows in the
    groups before its own plus its place within its group, so only the per-group count table
    (one row per group) is ordered globally.
    """
    counts = df.groupBy(*[c(g) for g in groups]).agg(F.count(F.lit(1)).alias("__c"))
    before = Window.orderBy(*[c(g) for g in groups]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__c").over(before), F.lit(0))).withColumn(
        "__n", F.sum("__c").over(Window.partitionBy())
    )
    within = Window.partitionBy(*[c(g) for g in groups]).orderBy(c(order))
    ranked = df.join(offsets.drop("__c"), list(groups)).withColumn(
        "__r", F.col("__off") + F.row_number().over(within) - 1
    )
    q = F.floor(F.col("__n") / k)
    m = F.col("__n") - q * k
    big = m * (q + 1)
    fold = F.when(F.col("__r") < big, F.floor(F.col("__r") / (q + 1))).otherwise(
        m + F.floor((F.col("__r") - big) / q)
    )
    return ranked.withColumn("fold", fold.cast("int")).drop("__off", "__n", "__r")


@dataclass
class Moments:
    """Sums of products over some rows: of the features and, last, the label; beside each sum, the plain column sums."""

    n: float
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n + other.n, self.sums + other.sums, self.products + other.products)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.n - other.n, self.sums - other.sums, self.products - other.products)

    def of(self, columns: np.ndarray) -> Moments:
        """The moments of some of the features and the label."""
        kept = np.append(columns, len(self.sums) - 1)
        return Moments(self.n, self.sums[kept], self.products[np.ix_(kept, kept)])

    def centred(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Mean products of the centred features with each other and with the label, and the label's variance."""
        mean = self.sums / self.n
        covariance = self.products / self.n - np.outer(mean, mean)
        return covariance[:-1, :-1], covariance[:-1, -1], max(0.0, covariance[-1, -1])

    def intercept(self, weights: np.ndarray) -> float:
        return float((self.sums[-1] - self.sums[:-1] @ weights) / self.n)

    def squared_error(self, weights: np.ndarray, intercept: float) -> float:
        """Sum of squared residuals of these rows."""
        w = np.append(weights, -1.0)
        return max(0.0, float(w @ self.products @ w + 2 * intercept * (w @ self.sums) + self.n * intercept**2))


def fold_moments(df: DataFrame, label: str, fold_col: str = "fold", features: str = "features") -> list[Moments]:
    """The moments of every fold, in the order of folds.

    Each task adds up its own rows, and the sums are then added across tasks row by row of the product table. Only the
    finished tables, one per fold and as wide as the design, reach the driver.
    """
    rows = df.select(F.col(fold_col).cast("int").alias("fold"), F.array_append(vector_to_array(F.col(features)), c(label).cast("double")).alias("x"))

    def table(found: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([k[0] for k in found], pa.int32()), pa.array([k[1] for k in found], pa.int32()), pa.array(list(found.values()), pa.list_(pa.float64())),
        ], names=["fold", "line", "x"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            x = np.column_stack([x, np.ones(len(x))])
            fold = batch.column("fold").to_numpy()
            for f in np.unique(fold).tolist():
                part = x[fold == f]
                sums[f] = sums.get(f, 0) + part.T @ part
        yield table({(f, i): line for f, products in sums.items() for i, line in enumerate(products)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            lines = batch.column("x").to_pylist()
            for f, i, line in zip(batch.column("fold").to_pylist(), batch.column("line").to_pylist(), lines, strict=True):
                sums[f, i] = sums.get((f, i), 0) + np.array(line)
        yield table(sums)

    schema = "fold int, line int, x array<double>"
    folds: dict[int, list] = {}
    for r in rows.mapInArrow(multiply, schema).repartition("fold", "line").mapInArrow(add, schema).sort("fold", "line").collect():
        folds.setdefault(r.fold, []).append(r.x)
    tables = [np.array(folds[f]) for f in sorted(folds)]
    return [Moments(t[-1, -1], t[-1, :-1], t[:-1, :-1]) for t in tables]


def elastic_net(products: np.ndarray, label: np.ndarray, alpha: float, rho: float, start: np.ndarray) -> np.ndarray:
    """The weights that minimise the objective, from centred mean products; exact up to rounding.

    While no weight changes its sign, the objective is quadratic in the weights that are not 0, and its minimum solves a
    linear system. A weight that would cross 0 on the way there is set to 0 and left out; when none would, the weight of
    0 whose gradient exceeds the penalty most is let in. Every step lowers the objective, so no set comes up twice; the
    number of steps is bounded all the same, as rounding might undo a very small one.
    """
    w, lasso, ridge = start.copy(), alpha * rho, alpha * (1 - rho)
    sign = np.sign(w)
    tolerance = 1e-9 * (lasso + np.abs(label).max(initial=0.0)) + 1e-14
    for _ in range(20 * len(w) + 20):
        active = np.flatnonzero(sign)
        if len(active):
            system = products[np.ix_(active, active)] + ridge * np.eye(len(active))
            goal = np.linalg.lstsq(system, label[active] - lasso * sign[active], rcond=None)[0]
            now = w[active]
            crossing = goal * sign[active] < 0
            if crossing.any():
                steps = np.where(crossing, now / np.where(crossing, now - goal, 1.0), np.inf)
                first = steps.argmin()
                w[active] = now + steps[first] * (goal - now)
                w[active[first]] = sign[active[first]] = 0.0
                continue
            w[active] = goal
        slope = label - products @ w
        slope[active] = 0.0
        enters = int(np.abs(slope).argmax()) if len(slope) else 0
        if not len(slope) or abs(slope[enters]) <= lasso + tolerance:
            return w
        sign[enters] = np.sign(slope[enters])
    return w


def alpha_grid(moments: Moments, rho: float = 0.5, n_alphas: int = 100, eps: float = 1e-3) -> np.ndarray:
    """``n_alphas`` penalties evenly spaced in log, from the smallest that zeroes every weight down to ``eps`` times it."""
    most = np.abs(moments.centred()[1]).max() / rho
    return np.geomspace(most, most * eps, n_alphas) if most > 0 else np.zeros(1)


def fit_path(moments: Moments, alphas: Sequence[float], rho: float = 0.5) -> list[np.ndarray]:
    """Weights for every penalty, from the largest down; each fit starts from the one before it."""
    products, label, _ = moments.centred()
    w, path = np.zeros(len(label)), []
    for alpha in alphas:
        w = elastic_net(products, label, float(alpha), rho, w)
        path.append(w)
    return path


def choose_penalty(folds: Sequence[Moments], alphas: Sequence[float], rho: float = 0.5) -> int:
    """Place of the penalty whose mean squared error, averaged over the folds left out in turn, is least."""
    everything = sum(folds[1:], folds[0])
    errors = []
    for fold in folds:
        train = everything - fold
        errors.append([fold.squared_error(w, train.intercept(w)) / fold.n for w in fit_path(train, alphas, rho)])
    return int(np.mean(errors, axis=0).argmin())


def eliminate(moments: Moments, alpha: float, rho: float = 0.5) -> tuple[list[int], list[np.ndarray]]:
    """Drop the feature with the smallest absolute weight and refit, until one is left.

    Returns the features in the order in which they went, the survivor last, and the weights of all features with every
    number of features, the largest number first. Of equal weights the later feature goes. Features of weight 0 go
    without a new fit, which would change nothing.
    """
    products, label, _ = moments.centred()
    left, dropped, fits = np.arange(len(label)), [], []
    w = elastic_net(products, label, alpha, rho, np.zeros(len(label)))
    while len(left):
        whole = np.zeros(len(label))
        whole[left] = w
        fits.append(whole)
        out = len(left) - 1 - int(np.abs(w)[::-1].argmin())
        refit = w[out] != 0
        dropped.append(int(left[out]))
        left, w = np.delete(left, out), np.delete(w, out)
        if refit and len(left):
            w = elastic_net(products[np.ix_(left, left)], label[left], alpha, rho, w)
    return dropped, fits


def rank_features(folds: Sequence[Moments], alpha: float, rho: float = 0.5) -> np.ndarray:
    """Rank of every feature by elimination; those of the best subset size get 1, the last one dropped before it 2.

    The best size has the highest mean R^2 over the folds, each left out of an elimination of its own; ties go to the
    smaller size.
    """
    everything = sum(folds[1:], folds[0])
    scores = []
    for fold in folds:
        train = everything - fold
        spread = fold.centred()[2] * fold.n
        errors = np.array([fold.squared_error(w, train.intercept(w)) for w in eliminate(train, alpha, rho)[1]])
        scores.append(1 - errors / spread if spread > 0 else np.where(errors > 0, 0.0, 1.0))
    mean = np.mean(scores, axis=0)[::-1]  # by size, from one feature
    size = int(mean.argmax()) + 1
    order = eliminate(everything, alpha, rho)[0][::-1]
    ranks = np.ones(len(order), int)
    ranks[order[size:]] = np.arange(2, len(order) - size + 2)
    return ranks


def select_ranked_features(ranking: DataFrame, skip: int = 4) -> list[str]:
    """Feature names from a saved ``(feature, rank)`` ranking, ordered by rank then name, without
    the first ``skip`` entries. The list is schema-sized and read on the driver."""
    ordered = ranking.select("feature", "rank").orderBy(F.col("rank").asc(), F.col("feature").asc())
    return [r.feature for r in ordered.collect()][skip:]
