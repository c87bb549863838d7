"""Edge cases of single operators on small frames built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopanel.functions.scalar import normalize_metro, round_to_grid, split_range, truncate_to_int
from geopanel.operators import profile as prof
from geopanel.operators.clean import column_roles, discover_categories, one_hot, weighted_one_hot
from geopanel.operators.geo import apply_overrides, insert_if_absent, override_map, refresh_gazetteer
from geopanel.operators.metrics import regression_scores
from geopanel.operators.models import pca_scores
from geopanel.operators.sampling import group_holdout, max_abs, stratified_split, stratum_quotas
from geopanel.operators.window import moving_features


def test_normalize_metro(spark):
    # Metro names in the raw export's style; the pairs are worked out by hand for the test.
    cases = [
        ("Akron, OH", "Akron, OH, OH"),
        ("Ogden-Clearfield, UT", "Ogden Clearfield,, UT"),
        ("Oxnard-Thousand Oaks-Ventura, CA", "Oxnard Thousand, CA"),
        ("New York-Newark-Jersey City, NY-NJ-PA", "New York, NY"),
        ("Non-Metro", "Non Metro"),
        ("Alpha, XY-ZW", "Alpha, XY, XY"),
        ("Akron,", None),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "msa string")
    got = [r.k for r in df.select(normalize_metro(F.col("msa")).alias("k")).collect()]
    assert got == [b for _, b in cases]


def test_round_half_even_and_truncate(spark):
    df = spark.createDataFrame([(40.5,), (41.5,), (-73.5,), (None,)], "x double")
    assert [r.v for r in df.select(round_to_grid(F.col("x")).alias("v")).collect()] == [40, 42, -74, None]
    df = spark.createDataFrame([(40.7,), (-73.9,)], "x double")
    assert [r.v for r in df.select(truncate_to_int(F.col("x")).alias("v")).collect()] == [40, -73]


def test_split_range(spark):
    df = spark.createDataFrame([("75.2-77.5",), (" 79.6 - 81.6",)], "r string")
    lo, hi = split_range(F.col("r"))
    assert [(r.lo, r.hi) for r in df.select(lo.alias("lo"), hi.alias("hi")).collect()] == [(75.2, 77.5), (79.6, 81.6)]


def _series(spark, values, years=None):
    years = years or list(range(2010, 2010 + len(values)))
    return spark.createDataFrame([(0, 0, y, v) for y, v in zip(years, values)], "lat int, lon int, year int, x double")


@pytest.mark.parametrize(
    "lag,expected",
    [(1, [10, 16.666667, 30]), (2, [10, 16, 27.368421]), (3, [10, 15.714286, 26.216216])],
)
def test_ema_skips_missing_years(spark, lag, expected):
    df = _series(spark, [10.0, 20.0, 40.0], [2010, 2011, 2014])
    out = moving_features(df, ["x"], lags=[lag]).orderBy("year").collect()
    assert [round(r[f"ema{lag}_x"], 6) for r in out] == pytest.approx(expected, abs=1e-6)


def test_ema_null_rows_age_earlier_values(spark):
    df = _series(spark, [None, 10.0, None, 40.0])
    out = [r.ema1_x for r in moving_features(df, ["x"], lags=[1]).orderBy("year").collect()]
    assert out[0] is None and out[1] == pytest.approx(10) and out[2] == pytest.approx(10)
    assert out[3] == pytest.approx(34)


def test_ema_matches_recursive_definition(spark):
    rng = np.random.default_rng(3)
    values = [None if rng.random() < 0.2 else float(v) for v in rng.normal(5, 3, 60)]
    df = _series(spark, values, list(range(1900, 1960)))
    got = [r.ema2_x for r in moving_features(df, ["x"], lags=[2]).orderBy("year").collect()]
    r = 2 / 3
    num = den = 0.0
    for v, g in zip(values, got):
        num, den = num * r, den * r
        if v is not None:
            num, den = num + v, den + 1
        if den == 0:
            assert g is None
        else:
            assert g == pytest.approx(num / den, rel=1e-9)


@pytest.mark.parametrize("lag", [1, 3])
def test_ema_long_series_exact(spark, lag):
    rng = np.random.default_rng(lag)
    n = 3000
    values = [None if rng.random() < 0.1 else float(v) for v in rng.normal(0, 100, n)]
    values[1500:2400] = [None] * 900
    df = spark.createDataFrame([(0, 0, t, v) for t, v in enumerate(values)], "lat int, lon int, year int, x double")
    got = [r[f"ema{lag}_x"] for r in moving_features(df, ["x"], lags=[lag]).orderBy("year").collect()]
    r = lag / (1 + lag)
    num = den = 0.0
    for v, g in zip(values, got):
        num, den = num * r, den * r
        if v is not None:
            num, den = num + v, den + 1
        if den == 0:
            assert g is None
        else:
            assert g == pytest.approx(num / den, rel=1e-9, abs=1e-9)


def test_ema_of_constant_long_series(spark):
    df = spark.createDataFrame([(0, 0, t, 1.0) for t in range(1200)], "lat int, lon int, year int, x double")
    got = [r.ema1_x for r in moving_features(df, ["x"], lags=[1]).collect()]
    assert len(got) == 1200 and all(v == pytest.approx(1.0) for v in got)


def test_expanding_mean_needs_i_values(spark):
    df = _series(spark, [10.0, 20.0, 40.0])
    out = [r.sma2_x for r in moving_features(df, ["x"], lags=[2], use_ema=False).orderBy("year").collect()]
    assert out[0] is None and out[1] == pytest.approx(15) and out[2] == pytest.approx(23.333333, abs=1e-6)


def test_moving_features_is_one_shuffle(spark):
    df = _series(spark, [1.0, 2.0, 3.0])
    plan = moving_features(df, ["x"], lags=[1, 2, 3])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1


def test_pearson_example_and_constant(spark):
    df = spark.createDataFrame([(2.0, 1.0, 3.0), (1.0, 2.0, 3.0), (5.0, 3.0, 3.0), (None, 9.0, 3.0)],
                               "x double, y double, k double")
    out = {r.column: r.r for r in prof.target_correlation(df, ["x", "k", "y"], "y").collect()}
    assert out["x"] == pytest.approx(0.720577, abs=1e-6)
    assert out["k"] is None and out["y"] == 1.0


def test_histogram_example(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (10.0,)], "v double")
    rows = prof.histogram(spark, df, ["v"]).orderBy("bin").collect()
    assert [r.n_cells for r in rows] == [1, 1, 0, 0, 0, 1, 0, 0, 0, 1]
    assert rows[0].lower == 0 and rows[-1].upper == pytest.approx(10)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = prof.histogram(spark, df, ["v"]).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == pytest.approx(3.5)
    assert sum(r.n_cells for r in rows) == 2


def test_top_by_ties_and_nulls(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 2.0)], "column string, variance double")
    high = prof.variance_extremes(df, 3).where("side = 'high'").orderBy("rank").collect()
    assert [r.column for r in high] == ["d", "a", "b"]
    low = prof.variance_extremes(df, 4).where("side = 'low'").orderBy("rank").collect()
    assert [r.column for r in low] == ["a", "b", "d", "c"]


def _strata(spark, sizes):
    rows = [(s, 0, y) for s, n in enumerate(sizes) for y in range(n)]
    return spark.createDataFrame(rows, "lat int, lon int, year int")


def test_quotas_example(spark):
    q = stratum_quotas(_strata(spark, [7, 5, 3]), ["lat", "lon"], 0.2).orderBy("lat").collect()
    assert [(r.n_train, r.n_test) for r in q] == [(6, 1), (4, 1), (2, 1)]


def test_stratified_split_exact_and_partition_independent(spark):
    df = _strata(spark, [7, 5, 3, 1, 9])
    a = stratified_split(df, ["year", "lat", "lon"], ["lat", "lon"], 0.2, seed=5)
    b = stratified_split(df.repartition(7), ["year", "lat", "lon"], ["lat", "lon"], 0.2, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n_test = a.groupBy("lat").agg(F.sum(F.col("is_test").cast("int")).alias("t")).orderBy("lat").collect()
    quotas = stratum_quotas(df, ["lat", "lon"], 0.2).orderBy("lat").collect()
    assert [r.t for r in n_test] == [q.n_test for q in quotas]
    assert sum(r.t for r in n_test) == math.ceil(0.2 * 25)


def test_group_holdout_keeps_cells_whole(spark):
    df = _strata(spark, [7, 5, 3, 1, 9])
    out = group_holdout(df, ["lat", "lon"], 0.2, seed=1)
    per_cell = out.groupBy("lat").agg(F.countDistinct("is_test").alias("k"), F.max(F.col("is_test").cast("int")).alias("t"))
    rows = per_cell.collect()
    assert all(r.k == 1 for r in rows) and sum(r.t for r in rows) == 1


def test_max_abs_example(spark):
    train = spark.createDataFrame([(3.0, -6.0, 0.0), (1.0, 2.0, 0.0)], "a double, b double, c double")
    s = max_abs(train, ["a", "b", "c"])
    assert (6 / s["a"], -3 / s["b"], 5 / s["c"]) == (2, -0.5, 5)


def test_regression_scores_example(spark):
    df = spark.createDataFrame([("t", 1.0, 1.0), ("t", 2.0, 2.0), ("t", 3.0, 4.0), ("k", 2.0, 2.0), ("k", 2.0, 2.0),
                                ("m", 2.0, 2.0), ("m", 2.0, 3.0)], "target string, actual double, predicted double")
    out = {r.target: (r.mse, r.r2) for r in regression_scores(df).collect()}
    assert out["t"][0] == pytest.approx(1 / 3) and out["t"][1] == pytest.approx(0.5)
    assert out["k"] == (0.0, 1.0) and out["m"][1] == 0.0


def test_pca_scores_example_and_sign(spark):
    df = spark.createDataFrame([(0, 1.0, 2.0), (1, 2.0, 4.0), (2, 3.0, 6.0)], "id int, a double, b double")
    fit = pca_scores(df, ["a", "b"], k=1, keep=["id"])
    scores = [r.pc1 for r in fit.scores.orderBy("id").collect()]
    assert scores == pytest.approx([-2.236068, 0, 2.236068], abs=1e-6)
    assert max(fit.loadings[0], key=abs) > 0


def test_pca_matches_numpy_svd(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 5)) * [5, 3, 1, 0.5, 0.1]
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "id int, a double, b double, c double, d double, e double")
    fit = pca_scores(df, list("abcde"), k=2, keep=["id"])
    xc = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(xc, full_matrices=False)
    for j in range(2):
        assert abs(np.dot(vt[j], fit.loadings[j])) == pytest.approx(1, abs=1e-8)


def test_one_hot_and_weighted(spark):
    df = spark.createDataFrame([("a", 2), ("b", None), (None, 5)], "k string, w int")
    rows = df.select(*one_hot(F.col("k"), ["a", "b"], "p"), *weighted_one_hot(F.col("k"), ["a"], F.col("w"), "q")).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 2), (0, 1, None), (0, 0, 0)]


def test_discover_categories_checks_nulls(spark):
    df = spark.createDataFrame([("b", 1), ("a", None), ("b", 2), (None, 3)], "k string, v int")
    values, counts, nulls = discover_categories(df, "k", ["v"])
    assert values == ["a", "b"] and counts == {"a": 1, "b": 2} and nulls == {"v": 1}


def test_override_map_latest_line_wins(spark):
    # Correction lines are made up for the test.
    lines = spark.createDataFrame(
        [(1, "Ogden Clearfield,, UT |  Clearfield, UT"), (2, "no pipe here"), (3, " A | B "), (4, "A|C | D")],
        "line_no long, line string",
    )
    got = {r.raw: r.fixed for r in override_map(lines).collect()}
    assert got == {"Ogden Clearfield,, UT": "Clearfield, UT", "A": "C | D"}
    keyed = spark.createDataFrame([("A",), ("Z",)], "k string")
    out = {r.k: r.fixed for r in apply_overrides(keyed, "k", override_map(lines), "fixed").collect()}
    assert out == {"A": "C | D", "Z": "Z"}


def test_refresh_keeps_cached_entries_and_is_idempotent(spark):
    cache = spark.createDataFrame([("a", 1.0, 1.0)], "query string, lat double, lon double")
    needed = spark.createDataFrame([("a",), ("b",), ("c",)], "query string")
    answers = spark.createDataFrame([("a", 9.0, 9.0), ("b", 2.0, 2.0), ("c", None, None)], "query string, lat double, lon double")
    refreshed, rejects = refresh_gazetteer(cache, needed, answers)
    assert sorted(map(tuple, refreshed.collect())) == [("a", 1.0, 1.0), ("b", 2.0, 2.0)]
    assert [r.query for r in rejects.collect()] == ["c"]
    again, _ = refresh_gazetteer(refreshed, needed, answers)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, refreshed.collect()))
    merged = insert_if_absent(cache, answers.where("lat is not null"))
    assert sorted(map(tuple, merged.collect())) == [("a", 1.0, 1.0), ("b", 2.0, 2.0)]


def test_column_roles_rules():
    roles = dict((n, (r, b)) for n, r, b in column_roles(
        ["year", "aqi", "population", "ema1_population", "cancer_Breast", "sma2_count", "ema4_cancer_x"]))
    assert roles["year"] == ("key", False) and roles["aqi"] == ("feature", False)
    assert roles["population"] == ("target", True) and roles["ema1_population"] == ("target", False)
    assert roles["sma2_count"] == ("target", False) and roles["ema4_cancer_x"] == ("target", True)
