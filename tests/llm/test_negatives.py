"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from geopanel.llm import negatives
from geopanel.sources.tables import read_table

SCHEMA = "vec_id long, label int, embedding array<float>, score string"
ANCHORS = "vec_id % 50 = 0"


def negatives_by_hand(rows):
    """Every anchor's negatives by comparing it with all rows. ``rows``: id, label, vector of whole numbers."""
    out = []
    for a, label, v in rows:
        if a % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(fits)]
    return sorted(out)


def whole(rows):
    usable = [r for r in rows if r.vec_id is not None and r.label is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return [(r.vec_id, r.label, [math.floor(256 * x) for x in r.embedding]) for r in usable]


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_equals_scoring_every_pair(spark, data_dir, scale):
    vectors = read_table(spark, f"{data_dir}/{scale}", "embeddings")
    got = negatives.hard_negatives(spark, vectors, ANCHORS)
    assert sorted(map(tuple, got.collect())) == negatives_by_hand(whole(vectors.collect()))


def test_clustered_copies_ties_and_odd_rows(spark, monkeypatch):
    # Vectors made up for the test: tight clusters, copies, zeros, other lengths and values that can't be compared.
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 12] * rng.choice([0.1, 1, 3]) + rng.normal(size=8) * 0.02).tolist(), "x") for i in range(2500)]
    rows += [(i, i % 4, [1.0] * 8, None) for i in range(2500, 3100)] + [(i, i % 2, [0.0] * 8, None) for i in range(3100, 3160)]
    rows += [(i, i % 2, [float(i % 7), -1.0, 2.0], None) for i in range(3160, 3260)]
    rows += [(3300, None, [1.0] * 8, ""), (3350, 1, None, ""), (3400, 1, [], ""), (3450, 1, [1.0, None], ""), (3500, 1, [math.nan] * 8, ""),
             (3550, 1, [math.inf] * 8, ""), (None, 1, [1.0] * 8, ""), rows[50], rows[51]]
    table = spark.createDataFrame(rows, SCHEMA)
    expected = negatives_by_hand(whole(spark.createDataFrame(rows[:-2], SCHEMA).collect()))
    for block_rows, anchor_rows in ((30_000, 50_000), (700, 20)):
        monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
        monkeypatch.setattr(negatives, "ANCHOR_ROWS", anchor_rows)
        assert sorted(map(tuple, negatives.hard_negatives(spark, table, ANCHORS).collect())) == expected
    assert negatives.hard_negatives(spark, table.limit(0), ANCHORS).count() == 0


def test_search_skips_clusters_out_of_reach():
    rng = np.random.default_rng(1)
    centres = np.eye(20) * 10
    vectors = np.concatenate([c + rng.normal(size=(600, 20)) * 0.01 for c in centres])
    tree = negatives.CoverTree(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors)
    read = []
    tree.vectors = type("Seen", (), {"__getitem__": lambda self, rows: read.append(rows.stop - rows.start) or vectors[tree.order[rows]]})()
    best = tree.best(vectors[3], 0, True, np.array([-np.inf]), np.array([np.inf]), 5)[0]
    scores = vectors @ vectors[3]
    assert [i for _, i in best] == np.argsort(-scores)[:5].tolist()
    assert sum(read) <= 1200
