"""Profile jobs against brute-force pandas/NumPy computations on the same panel."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from geopanel.plans import feeds, modelling, profiles

KEYS = ["year", "lat", "lon"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    panel = feeds.merged_panel(spark, root).toPandas()
    return spark, root, panel


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_column_variance(case):
    spark, root, panel = case
    got = {r.column: r.variance for r in profiles.column_variance(spark, root).collect()}
    want = panel.astype(float).var(ddof=1)
    assert set(got) == set(panel.columns)
    for n in panel.columns:
        assert _none(got[n]) == pytest.approx(_none(want[n]), rel=1e-9, abs=1e-9)


def test_target_correlation_and_top(case):
    spark, root, panel = case
    got = {r.column: r.r for r in profiles.target_correlation(spark, root).collect()}
    cols = [n for n in panel.columns if "cancer" not in n]
    assert set(got) == set(cols)
    y = panel["age-adjusted_rate"].astype(float)
    for n in cols:
        x = panel[n].astype(float)
        want = None if x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])
        if want is None:
            assert got[n] is None
        else:
            assert got[n] == pytest.approx(want, abs=1e-9)
    top = profiles.top_correlations(spark, root).orderBy("rank").collect()
    order = sorted(got.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))[:20]
    assert [r.column for r in top] == [k for k, _ in order]
    assert top[0].column == "age-adjusted_rate" and top[0].r == 1.0


def test_cell_means_and_histogram(case):
    spark, root, panel = case
    means = panel.groupby(["lat", "lon"])[["aqi", "age-adjusted_rate"]].mean()
    got = {(r.lat, r.lon): (r.aqi_mean, r.rate_mean) for r in profiles.cell_means(spark, root).collect()}
    assert len(got) == len(means)
    for (lat, lon), row in means.iterrows():
        assert got[(lat, lon)] == pytest.approx((row["aqi"], row["age-adjusted_rate"]))
    hist = profiles.cell_mean_histogram(spark, root).collect()
    for measure, col in (("aqi", "aqi"), ("age-adjusted_rate", "age-adjusted_rate")):
        v = means[col].to_numpy()
        lo, hi = v.min(), v.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / 10
        bins = np.minimum(np.floor((v - lo) / w).astype(int) + 1, 10)
        counts = [int((bins == k).sum()) for k in range(1, 11)]
        assert [r.n_cells for r in sorted((r for r in hist if r.measure == measure), key=lambda r: r.bin)] == counts


def test_density_counts_every_row(case):
    spark, root, panel = case
    dens = profiles.release_outcome_density(spark, root).toPandas()
    sums = dens.groupby("x_column")["n_rows"].sum()
    assert set(sums.index) == {"aqi", "sector_Petroleum Bulk Terminals"}
    assert (sums == len(panel)).all()


def test_ema_features_match_pandas_ewm(case):
    spark, root, panel = case
    ema = feeds.ema_features(spark, root).toPandas().sort_values(KEYS).reset_index(drop=True)
    base = panel.sort_values(["lat", "lon", "year"])
    values = [n for n in panel.columns if n not in KEYS]
    for i in (1, 2, 3):
        want = base.groupby(["lat", "lon"])[values].transform(lambda s: s.ewm(com=i).mean())
        want = pd.concat([base[KEYS], want.add_prefix(f"ema{i}_")], axis=1).sort_values(KEYS).reset_index(drop=True)
        for n in values[:: max(1, len(values) // 25)] + ["age-adjusted_rate"]:
            np.testing.assert_allclose(ema[f"ema{i}_{n}"], want[f"ema{i}_{n}"], rtol=1e-9, atol=1e-9)


def test_panel_shape_and_roles(case):
    spark, root, panel = case
    shape = {r.table: (r.n_rows, r.n_cols) for r in feeds.panel_shape(spark, root).collect()}
    assert shape["panel"] == (len(panel), len(panel.columns))
    assert shape["ema_panel"] == (len(panel), 4 * (len(panel.columns) - 3))
    roles = feeds.column_roles(spark, root).toPandas()
    assert (roles["role"] == "key").sum() == 3
    assert set(roles.loc[roles["base"], "column"]) == {
        n for n in panel.columns if any(t in n for t in ("age-adjusted_rate", "count", "cancer", "population"))
    }


def test_pca_loadings_match_numpy(case):
    spark, root, panel = case
    totals = panel.groupby(["lat", "lon"]).sum()
    terms = ("age-adjusted_rate", "count", "cancer", "population", "life_expectancy")
    feats = [n for n in totals.columns if not any(t in n for t in terms)]
    x = totals[feats].to_numpy(float)
    xc = x - x.mean(axis=0)
    cov = xc.T @ xc / (len(x) - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    rows = profiles.cell_pca_loadings(spark, root).collect()
    assert {r.feature for r in rows} == set(feats)
    for j, idx in enumerate(order, start=1):
        got = np.array([next(r.loading for r in rows if r.component == j and r.feature == f) for f in feats])
        assert abs(abs(np.dot(got, vecs[:, idx])) - 1) < 1e-6
        var = next(r.explained_variance for r in rows if r.component == j)
        assert var == pytest.approx(vals[idx], rel=1e-6)
        assert got[np.argmax(np.abs(got))] > 0


def test_split_quotas_match_split(case):
    spark, root, panel = case
    quotas = {(r.lat, r.lon): r for r in modelling.split_quotas(spark, root).collect()}
    split = modelling.stratified_split(spark, root).toPandas()
    assert len(split) == len(panel)
    tests = split.groupby(["lat", "lon"])["is_test"].sum()
    for key, q in quotas.items():
        assert tests[key] == q.n_test and q.n_train + q.n_test == q.n_rows
    assert split["is_test"].sum() == math.ceil(0.2 * len(panel))
