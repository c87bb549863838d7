"""Invariants of the fitted models: optimality, planted signals, and consistent result tables."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from geopanel.operators import boosting
from geopanel.operators.boosting import fit_together
from geopanel.operators.models import BoostParams, first_tree_nodes, fit_per_target, importances_rows
from geopanel.operators.selection import contiguous_folds
from geopanel.plans import modelling
from geopanel.plans.context import forget_runs
from geopanel.session import new_path


def _design(spark, n=80, d=6, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = 3 * x[:, 2] - 1.5 * x[:, 4] + 0.1 * rng.normal(size=n)
    rows = [(i // 8, 0, i % 8, Vectors.dense(x[i].tolist()), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, ["lat", "lon", "year", "features", "y"]), x, y


def _kkt_gap(x, y, w, b, alpha, rho):
    n = len(y)
    grad = x.T @ (y - x @ w - b) / n
    gap = 0.0
    for j in range(len(w)):
        if w[j] != 0:
            gap = max(gap, abs(grad[j] - alpha * rho * np.sign(w[j]) - alpha * (1 - rho) * w[j]))
        else:
            gap = max(gap, max(0.0, abs(grad[j]) - alpha * rho))
    return gap


def test_contiguous_folds_sizes(spark):
    df, _, _ = _design(spark, n=23)
    folds = contiguous_folds(df, ["lat", "lon"], "year", 5)
    sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [5, 5, 5, 4, 4]
    first = folds.where("fold = 0").select("lat", "year").collect()
    assert sorted((r.lat, r.year) for r in first) == [(0, y) for y in range(5)]


def test_boosted_fits_rank_planted_feature_first(spark):
    df, x, y = _design(spark)
    df = df.withColumn("y2", F.col("y") * 2)
    models = fit_per_target(df, ["y", "y2"], BoostParams(n_trees=20, depth=3), parallelism=2)
    rows = importances_rows(models, {"y": "y", "y2": "y2"}, [f"x{i}" for i in range(6)])
    for target in ("y", "y2"):
        imp = {f: v for t, f, v in rows if t == target}
        assert sum(imp.values()) == pytest.approx(1)
        assert max(imp, key=imp.get) == "x2"
    pred = models["y"].transform(df).select(F.avg((F.col("y") - F.col("prediction")) ** 2)).first()[0]
    assert pred < np.var(y)


def test_trees_grown_side_by_side_match_single_fits(spark, monkeypatch):
    """Same predictions and importances as separate MLlib fits, however many blocks hold the rows."""
    df, x, y = _design(spark)
    df = df.withColumn("y2", F.col("y") ** 2).repartition(3).persist()
    params = BoostParams(n_trees=12, depth=3)
    single = fit_per_target(df, ["y", "y2"], params, parallelism=2)
    for rows in (1000, 30):
        monkeypatch.setattr(boosting, "BLOCK_ROWS", rows)
        fits = fit_together(df, ["y", "y2"], params.n_trees, params.depth, params.rate, params.max_bins)
        for label, model in single.items():
            wanted = {tuple(r.features): r.prediction for r in model.transform(df).collect()}
            assert fits[label].predict(x) == pytest.approx(np.array([wanted[tuple(v)] for v in x]))
            # equally good splits can name different features
            assert fits[label].importances(6) == pytest.approx(model.featureImportances.toArray(), abs=0.02)


def test_jobs_do_not_grow_with_labels(spark):
    df, _, _ = _design(spark)
    labels = [f"y{i}" for i in range(12)]
    df = df.select("features", *[(F.col("y") * i).alias(n) for i, n in enumerate(labels)])
    jobs = []
    for some in (labels[:1], labels):
        spark.sparkContext.setJobGroup(f"{len(some)} labels", "")
        fit_together(df, some, 3, 2, 0.1, 32)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{len(some)} labels")))
    assert jobs[0] == jobs[1] > 0


def test_one_job_grows_all_trees_of_one_block(spark):
    df, _, _ = _design(spark)
    jobs = []
    for n_trees in (2, 20):
        spark.sparkContext.setJobGroup(f"{n_trees} trees", "")
        assert len(fit_together(df, ["y"], n_trees, 3, 0.1, 32)["y"].trees) == n_trees
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n_trees} trees")))
    assert jobs[0] == jobs[1] > 0


@pytest.fixture(scope="module")
def small_spec():
    return replace(modelling.SCRIPT, params=BoostParams(n_trees=4, depth=2))


def test_outcome_tables_are_consistent(spark, data_dir, small_spec):
    forget_runs()
    root = os.path.join(data_dir, "sf0.001")
    run = modelling.outcome_run(spark, root, small_spec)
    split = run.split_rows()
    n_test = split.where("is_test").count()
    pred = run.predictions()
    assert pred.count() == n_test * len(run.base_targets) == pred.select("year", "lat", "lon", "target").distinct().count()
    metrics = {r.target: r for r in run.metrics().collect()}
    assert set(metrics) == set(run.base_targets) and len(run.base_targets) == 24
    assert all(m.mse >= 0 and m.r2 <= 1 + 1e-12 for m in metrics.values())
    imp = run.importances()
    sums = imp.groupBy("target").agg(F.sum("importance").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 or r.s == 0 for r in sums)
    base_features = [f for f in run.features if not f.startswith("ema")]
    assert imp.count() == 24 * len(run.features) and len(run.features) == 4 * len(base_features)
    top = run.top_features().collect()
    lookup = {(r.target, r.feature): r.importance for r in imp.collect()}
    for r in top:
        assert lookup[(r.target, r.feature)] == r.importance
    # test rows never influence the scales: every training value is within [-1, 1]
    train = run.design().where(~F.col("is_test"))
    top_abs = train.select(F.explode(vector_to_array("features")).alias("v")).agg(F.max(F.abs("v"))).first()[0]
    assert top_abs <= 1 + 1e-12


def test_whole_cell_holdout_models_never_share_cells(spark, data_dir, small_spec):
    root = os.path.join(data_dir, "sf0.001")
    run = modelling.outcome_run(spark, root, replace(small_spec, split="whole_cell"))
    sides = run.split_rows().groupBy("lat", "lon").agg(F.countDistinct("is_test").alias("k"))
    assert sides.where("k > 1").count() == 0


def test_tree_nodes_shape(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    spec = replace(modelling.NOTEBOOK, params=BoostParams(n_trees=2, depth=3))
    run = modelling.outcome_run(spark, root, spec)
    model = run.models(["age-adjusted_rate"])[run.labels["age-adjusted_rate"]]
    nodes = first_tree_nodes(spark, model, run.features, new_path(spark, "tree")).collect()
    n_train = run.split_rows().where("not is_test").count()
    assert nodes[0].node_id == 0 and nodes[0].parent_id is None
    assert max(n.depth for n in nodes) <= 3
    assert sum(n.n_rows for n in nodes if n.is_leaf) == n_train
    inner = [n for n in nodes if not n.is_leaf]
    assert all(sum(1 for m in nodes if m.parent_id == n.node_id) == 2 for n in inner)
    assert all(n.feature in run.features for n in inner)


def test_select_ranked_features_drops_first_entries(spark):
    ranking = spark.createDataFrame(
        [("b", 1), ("a", 1), ("c", 2), ("d", 3), ("e", 5), ("f", 4)], "feature string, rank int"
    )
    from geopanel.operators.selection import select_ranked_features

    assert select_ranked_features(ranking, 4) == ["f", "e"]


def test_ranked_feature_models_use_saved_list(spark, data_dir, tmp_path, small_spec, monkeypatch):
    from geopanel.plans import selection

    root = os.path.join(data_dir, "sf0.001")
    path = str(tmp_path / "ranking")
    names = ["aqi", "defining_Ozone", "fugitive_air", "stack_air", "ema1_aqi", "ema2_aqi"]
    spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "feature string, rank int").write.parquet(path)
    monkeypatch.setattr(selection, "SCRIPT", small_spec)
    scores = selection.ranked_feature_models(spark, root, path).collect()
    run = modelling.outcome_run(spark, root, replace(small_spec, features=("ema1_aqi", "ema2_aqi")))
    assert run.features == ["ema1_aqi", "ema2_aqi"]
    assert run.design().select("features").first().features.size == 2
    assert sorted(scores) == sorted(run.metrics().collect()) and {r.target for r in scores} == set(run.base_targets)


def test_feature_noise_touches_train_rows_only(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    clean = modelling.outcome_run(spark, root, modelling.NOTEBOOK).design()
    noisy = modelling.outcome_run(spark, root, replace(modelling.NOTEBOOK, feature_noise=0.01)).design()
    keys = ["year", "lat", "lon"]
    a = {tuple(r[k] for k in keys): (r.is_test, r.features.toArray()) for r in clean.collect()}
    b = {tuple(r[k] for k in keys): r.features.toArray() for r in noisy.repartition(5).collect()}
    diffs = []
    for key, (is_test, x) in a.items():
        if is_test:
            assert np.array_equal(x, b[key])
        else:
            diffs.append(b[key] - x)
    d = np.concatenate(diffs)
    assert abs(d.mean()) < 0.002 and 0.008 < d.std() < 0.012


def test_prediction_noise_is_seeded(spark, data_dir):
    from geopanel.functions.random import seeded_normal

    df = spark.range(20000).select(F.col("id").cast("int").alias("year"), F.lit(1).alias("lat"), F.lit(2).alias("lon"))
    z = df.select(seeded_normal(7, "prediction", F.lit("t"), F.col("year"), F.col("lat"), F.col("lon")).alias("z"))
    first = [r.z for r in z.collect()]
    again = [r.z for r in df.repartition(7).orderBy("year").select(
        seeded_normal(7, "prediction", F.lit("t"), F.col("year"), F.col("lat"), F.col("lon")).alias("z")).collect()]
    assert first == again
    assert abs(np.mean(first)) < 0.03 and abs(np.std(first) - 1) < 0.03


def test_elastic_net_job_meets_optimality_conditions(spark, data_dir):
    from geopanel.plans import selection

    root = os.path.join(data_dir, "sf0.001")
    out = selection.elastic_net_cv(spark, root).collect()
    run = modelling.outcome_run(spark, root, modelling.SCRIPT)
    label = run.labels["age-adjusted_rate"]
    train = run.design().where(~F.col("is_test")).select("features", label).collect()
    x = np.array([r.features.toArray() for r in train])
    y = np.array([r[label] for r in train])
    coef = {r.feature: r.coefficient for r in out}
    w = np.array([coef[f] for f in run.features])
    alpha, intercept = out[0].alpha, out[0].intercept
    assert len(out) == len(run.features) and all(r.alpha == alpha for r in out)
    assert _kkt_gap(x, y, w, intercept, alpha, 0.5) < 1e-4
    assert abs(np.mean(y - x @ w - intercept)) < 1e-6
