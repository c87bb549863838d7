"""Hard negatives: rows of another label that are nearly, but not quite, as close to an anchor as its positives.

Vectors are dealt into blocks. A task puts each block into a cover tree and then streams anchors through it. Vectors get
one more component that gives all of them the same norm, so that a node's covering radius bounds the inner products of
everything below it. The search goes down best node first, skips nodes outside the wanted scores, and computes the
products in the leaves it reaches exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.session import materialize

#: Most vectors of one tree, and most anchors that one task sends through it.
BLOCK_ROWS = 30_000
ANCHOR_ROWS = 50_000
#: A block is not made smaller than this for the sake of busy cores.
LEAST_ROWS = 1_000
#: Radii shrink by this factor from level to level. A node whose children would be more than these is a leaf.
SHRINK = 0.8
MOST_CHILDREN = 48
LEAF_ROWS = 256

FOUND = "anchor_id long, window_id long, window_score double, vec_id long, score double"


@dataclass
class Node:
    """Children with their centres and angular radii, or the place of a leaf's rows."""

    first: int
    end: int
    centres: np.ndarray | None = None
    angles: np.ndarray | None = None
    children: tuple[Node, ...] = ()


class CoverTree:
    """A cover tree over ``vectors``; ``ids`` and ``labels`` belong to their rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.norm = math.sqrt(squares.max())
        missing = np.sqrt(np.maximum(self.norm**2 - squares, 0))
        self.points = np.column_stack([vectors, missing]) / (self.norm or 1.0)
        self.order = np.arange(len(ids))
        self.root = self._grow(0, len(ids), 2.0)
        self.ids, self.labels, self.vectors = ids[self.order], labels[self.order], vectors[self.order]
        del self.points

    def _grow(self, first: int, end: int, radius: float) -> Node:
        """Cover the rows from ``first`` to ``end`` with centres whose balls have ``SHRINK`` times the radius."""
        if end - first <= LEAF_ROWS:
            return Node(first, end)
        radius *= SHRINK
        left, groups, centres, angles = self.order[first:end], [], [], []
        while len(left) and len(groups) < MOST_CHILDREN:
            centre = self.points[left[0]]
            apart = np.linalg.norm(self.points[left] - centre, axis=1)
            inside = apart <= radius
            groups.append(left[inside])
            centres.append(centre[:-1])
            angles.append(2 * math.asin(min(1.0, apart[inside].max() / 2)))
            left = left[~inside]
        if len(left) or len(groups) == 1 and angles[0] == 0:
            return Node(first, end)
        self.order[first:end] = np.concatenate(groups)
        cuts = first + np.concatenate([[0], np.cumsum([len(g) for g in groups])])
        children = tuple(self._grow(a, b, radius) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        return Node(first, end, np.array(centres), np.array(angles), children)

    def best(self, query: np.ndarray, label: int, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
        """For each window from ``low`` to ``high``, the ``k`` greatest scores in it as ``(-score, id)``, best first.

        Only rows of the same, or of another, ``label`` count. Equal scores go to the smaller id.
        """
        length = float(np.linalg.norm(query))
        unit, reach = query / (length or 1.0), length * self.norm
        slack = 1e-9 * reach
        found: list[list[tuple[float, int]]] = [[] for _ in low]
        needed, top = low.copy(), high.max()
        queue = [(-math.inf, 0, self.root)]
        pushed = 0
        while queue and -queue[0][0] >= needed.min():
            node = heapq.heappop(queue)[2]
            if node.children:
                angle = np.arccos(np.clip(node.centres @ unit, -1.0, 1.0))
                upper = reach * np.cos(np.maximum(angle - node.angles, 0.0)) + slack
                lower = reach * np.cos(np.minimum(angle + node.angles, math.pi)) - slack
                for i in np.flatnonzero((upper >= needed.min()) & (lower <= top)):
                    pushed += 1
                    heapq.heappush(queue, (-upper[i], pushed, node.children[i]))
                continue
            scores = self.vectors[node.first : node.end] @ query
            rows = np.flatnonzero((scores >= needed.min()) & (scores <= top) & ((self.labels[node.first : node.end] == label) == same))
            if not len(rows):
                continue
            ids, scores = self.ids[node.first + rows], scores[rows]
            for w in range(len(low)):
                inside = np.flatnonzero((scores >= needed[w]) & (scores <= high[w]))
                if len(inside):
                    inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                    found[w] = sorted(found[w] + list(zip((-scores[inside]).tolist(), ids[inside].tolist(), strict=True)))[:k]
                    if len(found[w]) == k:
                        needed[w] = max(low[w], -found[w][-1][0])
        return found


def _search(batches: Iterator[pa.RecordBatch], same: bool, low: float, high: float, k: int) -> Iterator[pa.RecordBatch]:
    """Read each block's vectors, then search its tree for every anchor that follows them."""
    block, parts, tree = None, [], None
    for batch in batches:
        keys = np.column_stack([batch.column(n).to_numpy() for n in ("width", "block", "part")])
        anchors = batch.column("is_anchor").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1) | (anchors[1:] != anchors[:-1])])
        for first, end in zip(cuts, np.append(cuts[1:], len(keys)), strict=True):
            rows = batch.slice(first, end - first)
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            vectors = rows.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            if block != tuple(keys[first]):
                block, parts, tree = tuple(keys[first]), [], None
            if not anchors[first]:
                parts.append((ids, labels, vectors))
                continue
            if tree is None:
                if not parts:
                    continue
                tree, parts = CoverTree(*(np.concatenate(x) for x in zip(*parts, strict=True))), []
            out: dict[str, list] = {n.split()[0]: [] for n in FOUND.split(", ")}
            for vec_id, label, vector, windows in zip(ids, labels, vectors, rows.column("windows").to_pylist(), strict=True):
                scores = np.array([w["score"] for w in windows])
                if same:  # one open window, for the rows nearest to the anchor; one more than needed, as it finds itself
                    hits = [[h for h in tree.best(vector, label, True, np.array([-np.inf]), np.array([np.inf]), k + 1)[0] if h[1] != vec_id][:k]]
                else:
                    hits = tree.best(vector, label, False, low * scores / 100, high * scores / 100, k)
                for window, rows_found in zip(windows, hits, strict=True):
                    for score, found in rows_found:
                        for name, value in zip(out, (vec_id, window["vec_id"], window["score"], found, -score), strict=True):
                            out[name].append(value)
            yield pa.RecordBatch.from_pydict({n: pa.array(v, pa.float64() if "score" in n else pa.int64()) for n, v in out.items()})


def usable_vectors(vectors: DataFrame, scale: float | None) -> DataFrame:
    """``vec_id``, ``label``, ``vector`` and its ``width`` of the rows that can take part, one per ``vec_id``."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(math.inf)))
    whole = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("double")) if scale else x
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    one = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
    return one.select("vec_id", "row.*", F.size("row.vector").alias("width"))


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, anchors: Column | str, n_positives: int = 5, n_negatives: int = 3,
    low: float = 50, high: float = 95, scale: float | None = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels scoring ``low`` to ``high`` percent of it.

    ``vectors`` holds ``vec_id``, ``label`` (a number) and ``embedding``; ``anchors`` is a condition on ``vec_id``. Scores
    are inner products. With ``scale``, components become whole multiples of its inverse, and scores exact integers. An
    anchor's positives are the ``n_positives`` best rows of its label. Of the negatives, the ``n_negatives`` best are
    returned. Ties go to the smaller id.

    Rows with a null id or label, or with a null, empty or non-finite vector, take no part; of rows with the same id, the
    least counts. Only vectors of equal length are compared. Other columns are not read. An empty table gives no rows.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = materialize(spark, usable_vectors(vectors, scale), "vectors")
    chosen = rows.where(anchors)
    n, n_anchors = rows.count(), chosen.count()
    blocks = max(1, -(-n // BLOCK_ROWS), min(2 * spark.sparkContext.defaultParallelism, n // LEAST_ROWS))
    parts = max(1, -(-n_anchors // ANCHOR_ROWS))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def deal(queries: DataFrame) -> DataFrame:
        """Every vector with every part of the anchors, and every anchor with every block; vectors come first."""
        kind = queries.schema["windows"].dataType
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
        held = rows.select("*", block, F.lit(False).alias("is_anchor"), F.lit(None).cast(kind).alias("windows")).select("*", each(parts).alias("part"))
        asked = queries.select("*", part, F.lit(True).alias("is_anchor")).select("*", each(blocks).alias("block"))
        key = ["width", "block", "part"]
        return held.unionByName(asked).repartition(blocks * parts, *key).sortWithinPartitions(*key, "is_anchor")

    none = F.array(F.struct(F.lit(0).cast("long").alias("vec_id"), F.lit(0.0).alias("score")))
    near = deal(chosen.withColumn("windows", none)).mapInArrow(partial(_search, same=True, low=0, high=0, k=n_positives), FOUND)
    best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "vec_id")
    positives = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_positives)
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("windows"))
    queries = materialize(spark, chosen.join(windows, "vec_id"), "anchor-windows")

    far = deal(queries).mapInArrow(partial(_search, same=False, low=low, high=high, k=n_negatives), FOUND)
    best = Window.partitionBy("anchor_id", "window_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_negatives)
    return ranked.select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("window_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
