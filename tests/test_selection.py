"""Elastic nets and eliminations from product sums, against fits on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from geopanel.operators import selection as S
from geopanel.plans import selection


def moments_of(x, y):
    z = np.column_stack([x, y])
    return S.Moments(len(y), z.sum(axis=0), z.T @ z)


def gap(x, y, w, alpha, rho=0.5):
    """How far ``w`` is from meeting the objective's optimality conditions on the rows."""
    slope = (x - x.mean(0)).T @ (y - y.mean() - (x - x.mean(0)) @ w) / len(y)
    at_zero = np.maximum(0, np.abs(slope) - alpha * rho)
    return np.where(w != 0, np.abs(slope - alpha * rho * np.sign(w) - alpha * (1 - rho) * w), at_zero).max()


@pytest.fixture
def rows():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(80, 6))
    return x, 3 * x[:, 2] - 1.5 * x[:, 4] + 0.1 * rng.normal(size=80)


def test_one_fit_example():
    moments = moments_of(np.array([[1.0], [2.0], [3.0]]), np.array([10.0, 20.0, 60.0]))
    assert S.fit_path(moments, [1.0])[0][0] == pytest.approx(13.857143, abs=1e-5)


@pytest.mark.parametrize(("n", "width"), [(80, 6), (15, 120), (60, 200)])
def test_every_fit_of_a_path_is_optimal(n, width):
    rng = np.random.default_rng(width)
    x = rng.normal(size=(n, 8)) @ rng.normal(size=(8, width)) + 0.05 * rng.normal(size=(n, width))
    x[:, 3] = x[:, 2]
    x[:, 5] = 1.0
    y = x[:, 0] - 2 * x[:, 1] + rng.normal(size=n)
    moments = moments_of(x, y)
    alphas = S.alpha_grid(moments, 0.5, 30)
    path = S.fit_path(moments, alphas)
    assert alphas[0] == pytest.approx(np.abs((x - x.mean(0)).T @ (y - y.mean())).max() / (n * 0.5))
    assert alphas[-1] == pytest.approx(alphas[0] / 1000) and np.all(path[0] == 0) and np.any(path[-1] != 0)
    assert max(gap(x, y, w, a) for w, a in zip(path, alphas, strict=True)) < 1e-7
    w, b = path[-1], moments.intercept(path[-1])
    assert moments.squared_error(w, b) == pytest.approx(((y - x @ w - b) ** 2).sum(), rel=1e-6, abs=1e-6)


def test_sums_of_folds_come_from_one_pass(spark, rows):
    x, y = rows
    df = spark.createDataFrame([(i % 3, Vectors.dense(x[i].tolist()), float(y[i])) for i in range(80)], ["fold", "features", "y"])
    for fold, found in enumerate(S.fold_moments(df.repartition(7), "y")):
        expected = moments_of(x[fold::3], y[fold::3])
        assert found.n == expected.n and np.allclose(found.sums, expected.sums) and np.allclose(found.products, expected.products)
    assert S.fold_moments(df.limit(0), "y") == []


def test_penalty_has_least_error_on_rows_left_out(rows):
    x, y = rows
    folds = [moments_of(x[f::5], y[f::5]) for f in range(5)]
    alphas = S.alpha_grid(moments_of(x, y), 0.5, 12)
    errors = []
    for f in range(5):
        left = np.arange(80) % 5 != f
        train = moments_of(x[left], y[left])
        errors.append([np.mean((y[~left] - x[~left] @ w - train.intercept(w)) ** 2) for w in S.fit_path(train, alphas)])
    assert S.choose_penalty(folds, alphas) == int(np.mean(errors, axis=0).argmin())


def test_elimination_drops_one_feature_at_a_time(rows):
    x, y = rows
    dropped, fits = S.eliminate(moments_of(x, y), 0.02)
    assert sorted(dropped) == list(range(6)) and set(dropped[-2:]) == {2, 4} and dropped[-1] == 2
    left = list(range(6))
    for feature, w in zip(dropped, fits, strict=True):
        assert gap(x[:, left], y, w[left], 0.02) < 1e-7
        assert abs(w[feature]) == np.abs(w[left]).min()
        left.remove(feature)
    ranks = S.rank_features([moments_of(x[f::5], y[f::5]) for f in range(5)], 0.02)
    assert ranks[2] == ranks[4] == 1 and sorted(r for r in ranks if r > 1) == list(range(2, 2 + (ranks > 1).sum()))


def test_ranking_job(spark, data_dir, tmp_path):
    path = str(tmp_path / "ranking")
    got = selection.fixed_penalty_elimination(spark, f"{data_dir}/sf0.1", path=path).collect()
    later = sorted(r.rank for r in got if not r.selected)
    assert later == list(range(2, len(later) + 2)) and all(r.rank == 1 for r in got if r.selected)
    assert len(got) == 392 and 1 <= sum(r.selected for r in got) < 392
    assert spark.read.parquet(path).count() == len(got)
