"""Feature selection jobs: elastic nets and backward elimination on the script's scaled design."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.operators import selection as S
from geopanel.plans import panel as P
from geopanel.plans.modelling import SCRIPT, TARGET, OutcomeRun, outcome_run
from geopanel.session import materialize

N_FOLDS = 5
N_ALPHAS = 100
L1_RATIO = 0.5


def _training_folds(run: OutcomeRun, target: str) -> list[S.Moments]:
    """Product sums of the scaled training rows in 5 contiguous folds ordered by (lat, lon, year); one pass over them."""
    def build() -> list[S.Moments]:
        label = run.labels[target]
        train = run.design().where(~F.col("is_test")).select(*P.KEYS, "features", label)
        return S.fold_moments(S.contiguous_folds(train, P.CELL, "year", N_FOLDS), label)

    return run.run.memo(("fold_moments", run.design_key, target), build)


def _chosen_penalty(folds: list[S.Moments]) -> tuple[np.ndarray, int]:
    """The candidate penalties and the place of the best."""
    alphas = S.alpha_grid(sum(folds[1:], folds[0]), L1_RATIO, N_ALPHAS)
    return alphas, S.choose_penalty(folds, alphas, L1_RATIO)


def elastic_net_cv(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Elastic-net coefficients of ``target`` on the script's scaled training rows.

    The penalty is chosen among 100 log-spaced values by mean validation error over 5 folds and then fitted on all
    training rows. One row per feature with its ``coefficient``; ``alpha`` and ``intercept`` are repeated. Without
    training rows there are no rows.
    """
    run = outcome_run(spark, root, SCRIPT)
    schema = "feature string, coefficient double, alpha double, intercept double"
    folds = _training_folds(run, target)
    if not folds:
        return spark.createDataFrame([], schema)
    alphas, best = _chosen_penalty(folds)
    everything = sum(folds[1:], folds[0])
    weights = S.fit_path(everything, alphas[: best + 1], L1_RATIO)[-1]
    rows = [(name, float(w), float(alphas[best]), everything.intercept(weights)) for name, w in zip(run.features, weights, strict=True)]
    return spark.createDataFrame(rows, schema)


def fixed_penalty_elimination(spark: SparkSession, root: str, target: str = TARGET, path: str | None = None) -> DataFrame:
    """Rank the features for ``target`` by dropping the weakest elastic-net coefficient again and again.

    The penalty is that of :func:`elastic_net_cv` on all features and stays the same throughout. ``selected`` features,
    those of the subset size with the best mean R^2 over 5 folds, have ``rank`` 1. The ranking is saved as a table at
    ``path`` (default: a fresh folder under the work folder) and read back.
    """
    run = outcome_run(spark, root, SCRIPT)
    folds = _training_folds(run, target)
    ranks = S.rank_features(folds, float(np.take(*_chosen_penalty(folds))), L1_RATIO) if folds else []
    rows = [(name, int(rank), bool(rank == 1)) for name, rank in zip(run.features, ranks, strict=False)]
    ranking = spark.createDataFrame(rows, "feature string, rank int, selected boolean")
    if path is None:
        return materialize(spark, ranking, "feature-ranking")
    ranking.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ranked_feature_models(spark: SparkSession, root: str, ranking_path: str | None = None, skip: int = 4) -> DataFrame:
    """Refit every script outcome model on the features of a saved elimination ranking.

    The ranking table at ``ranking_path`` (default: that of :func:`fixed_penalty_elimination`) holds ``(feature, rank)``;
    it is ordered by rank then name and its first ``skip`` entries are dropped. Split, scaling and boosting are those of
    the script preset. One row per base outcome with its test MSE and R^2.
    """
    ranking = spark.read.parquet(ranking_path) if ranking_path else fixed_penalty_elimination(spark, root)
    features = S.select_ranked_features(ranking, skip)
    return outcome_run(spark, root, replace(SCRIPT, features=tuple(features))).metrics()
