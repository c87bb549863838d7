"""Jobs that fit models, run with a few small trees: every one keeps its keys, ranges and relations to the others."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from geopanel.operators.models import BoostParams
from geopanel.operators.sampling import group_holdout
from geopanel.plans import feeds, modelling, places, profiles
from geopanel.plans.context import FEEDS
from geopanel.sources.tables import read_table, table_path

FEW = BoostParams(n_trees=3, depth=2)


@pytest.fixture
def few_trees(monkeypatch):
    for name in ("SCRIPT", "NOTEBOOK", "HOLDOUT"):
        monkeypatch.setattr(modelling, name, replace(getattr(modelling, name), params=FEW))


def test_estimates_cover_cells_without_reports(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = modelling.unreported_rate_estimates(spark, root, FEW).collect()
    wanted = feeds.panel_coverage(spark, root).where("in_air and in_release and has_life and not in_incidence").select("year", "lat", "lon")
    assert sorted(r[:3] for r in got) == sorted(map(tuple, wanted.collect())) and got
    rates = [r[0] for r in feeds.merged_panel(spark, root).select("`age-adjusted_rate`").collect()]
    assert len({r.error for r in got}) == 1 and got[0].error >= 0
    assert all(min(rates) * 0.5 <= r.estimated_rate <= max(rates) * 1.5 for r in got)


def test_no_estimates_without_a_panel(spark, data_dir, tmp_path):
    for name in FEEDS:
        rows = read_table(spark, f"{data_dir}/sf0.001", name)
        (rows.where("year is null") if name == "cancer_incidence" else rows).write.parquet(table_path(str(tmp_path), name))
    assert modelling.unreported_rate_estimates(spark, str(tmp_path), FEW).count() == 0
    assert feeds.feed_losses(spark, str(tmp_path)).where("n_in_panel > 0").count() == 0


def test_noise_leaves_clean_scores_and_moves_noisy_ones(spark, data_dir, few_trees):
    root = f"{data_dir}/sf0.01"
    clean = {r.target: r for r in modelling.notebook_outcome_models(spark, root).collect()}
    noisy = {r.target: r for r in modelling.noise_robustness(spark, root).collect()}
    assert set(noisy) == set(clean) and all((noisy[t].mse, noisy[t].r2) == (clean[t].mse, clean[t].r2) for t in clean)
    assert any(r.noisy_mse != r.mse for r in noisy.values())


def test_prediction_noise_raises_the_error_as_expected(spark, data_dir, few_trees):
    root = f"{data_dir}/sf0.1"
    clean = {r.target: r.mse for r in modelling.outcome_models(spark, root).collect()}
    noisy = {r.target: r.mse for r in modelling.prediction_noise_scores(spark, root).collect()}
    added = [noisy[t] - clean[t] for t in clean]
    assert set(noisy) == set(clean) and sum(added) / len(added) == pytest.approx(0.05**2, abs=0.002)
    predictions = modelling.outcome_predictions(spark, root)
    again = predictions.groupBy("target").agg(F.avg((F.col("actual") - F.col("predicted")) ** 2).alias("mse")).collect()
    assert {r.target: r.mse for r in again} == pytest.approx(clean)


def test_importances_and_tree(spark, data_dir, few_trees):
    root = f"{data_dir}/sf0.01"
    every = modelling.notebook_feature_importances(spark, root).toPandas()
    for target, rows in modelling.notebook_top_features(spark, root).toPandas().groupby("target"):
        mine = every[every.target == target].sort_values(["importance", "feature"], ascending=False)
        assert rows.sort_values("rank").feature.tolist() == mine.feature.tolist()[:5]
    nodes = {r.node_id: r for r in modelling.best_tree_nodes(spark, root).collect()}
    assert all(n.parent_id is None or nodes[n.parent_id].depth == n.depth - 1 for n in nodes.values()) and max(n.depth for n in nodes.values()) <= 3


def test_profiles_of_the_smoothed_panel(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    smoothed = feeds.ema_features(spark, root).drop("year", "lat", "lon").toPandas()
    extremes = profiles.ema_variance_extremes(spark, root).collect()
    variances = smoothed.var()
    assert all(r.variance == pytest.approx(variances[r.column], rel=1e-6) for r in extremes)
    assert max(r.variance for r in extremes) == pytest.approx(variances.max())
    top = profiles.ema_top_correlations(spark, root).collect()
    links = smoothed.corrwith(smoothed["age-adjusted_rate"])
    assert all(r.r == pytest.approx(links[r.column], abs=1e-6) for r in top) and len(top) == 20


@pytest.mark.parametrize(("share", "held"), [(0.07, 7), (0.2, 20), (0.29, 29)])
def test_share_of_whole_cells_is_exact(spark, share, held):
    split = group_holdout(spark.range(300).select((F.col("id") % 100).alias("cell")), ["cell"], share)
    assert split.where("is_test").select("cell").distinct().count() == held


def test_second_refresh_looks_up_only_missing_keys(spark, data_dir, tmp_path, monkeypatch):
    root = str(tmp_path)
    for name in FEEDS:
        read_table(spark, f"{data_dir}/sf0.001", name).write.parquet(table_path(root, name))
    first = sorted(places.refresh_gazetteer(spark, root).collect())
    asked, refresh = [], places.refresh

    def watched(cache, needed, answers):
        asked.append(needed.join(cache, "query", "left_anti").count())
        return refresh(cache, needed, answers)

    monkeypatch.setattr(places, "refresh", watched)
    assert sorted(places.refresh_gazetteer(spark, root).collect()) == first
    assert asked == [places.unresolved_places(spark, root).select("query").distinct().count()]
