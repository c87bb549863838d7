"""Statistical profiles of the merged panel and its smoothed features, and the cell PCA view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.operators import profile as prof
from geopanel.operators.aggregate import cell_totals
from geopanel.operators.clean import NOTEBOOK_TARGET_TERMS, is_target
from geopanel.operators.models import pca_scores
from geopanel.plans import panel as P
from geopanel.plans.context import study
from geopanel.session import materialize

TARGET = "age-adjusted_rate"


def column_variance(spark: SparkSession, root: str) -> DataFrame:
    """Sample variance of every panel column, keys included."""
    panel = study(spark, root).panel()
    return prof.column_variance(panel, panel.columns)


def variance_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest- and ten lowest-variance panel columns."""
    return prof.variance_extremes(column_variance(spark, root))


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every non-cancer panel column (keys included) with the age-adjusted rate."""
    panel = study(spark, root).panel()
    cols = [n for n in panel.columns if "cancer" not in n]
    return prof.target_correlation(panel, cols, TARGET)


def top_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The twenty panel columns with the highest signed correlation with the age-adjusted rate."""
    return prof.top_correlations(target_correlation(spark, root))


def _ema_values(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    ema = study(spark, root).ema_features()
    return ema, [n for n in ema.columns if n not in P.KEYS]


def ema_variance_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest- and lowest-variance value columns of the smoothed panel."""
    ema, values = _ema_values(spark, root)
    return prof.variance_extremes(prof.column_variance(ema, values))


def ema_top_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The twenty smoothed-panel value columns most positively correlated with the plain rate."""
    ema, values = _ema_values(spark, root)
    cols = [n for n in values if "cancer" not in n]
    return prof.top_correlations(prof.target_correlation(ema, cols, TARGET))


def cell_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean yearly air index and age-adjusted rate of each panel cell."""
    panel = study(spark, root).panel()
    return panel.groupBy("lat", "lon").agg(
        F.avg("aqi").alias("aqi_mean"), F.avg(c(TARGET)).alias("rate_mean")
    )


def cell_mean_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of the cells' mean air index and mean age-adjusted rate."""
    means = cell_means(spark, root)
    return prof.histogram(spark, means, ["aqi_mean", "rate_mean"], ["aqi", TARGET])


def release_outcome_density(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean rate per 10x10 bin of the rate against the air index and against petroleum
    bulk terminal report counts."""
    panel = study(spark, root).panel()
    return prof.scatter_density(panel, ["aqi", "sector_Petroleum Bulk Terminals"], TARGET)


def _cell_pca(spark: SparkSession, root: str):
    """Cell totals over the years (year summed too), outcomes left out except the colouring rate."""
    run = study(spark, root)

    def build():
        panel = run.panel()
        totals = cell_totals(panel, [n for n in panel.columns if n not in P.CELL])
        features = [n for n in totals.columns if n not in P.CELL and not is_target(n, NOTEBOOK_TARGET_TERMS)]
        fit = pca_scores(totals, features, k=2, keep=["lat", "lon", TARGET])
        return fit, materialize(spark, fit.scores, "cell-pca")

    return run.memo("cell_pca", build)


def cell_pca(spark: SparkSession, root: str) -> DataFrame:
    """One point per cell: first two principal component scores and its summed age-adjusted rate."""
    _, scores = _cell_pca(spark, root)
    return scores.select("lat", "lon", "pc1", "pc2", c(TARGET))


def cell_pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loadings of the two cell components on each fitted column, with each component's variance."""
    fit, scores = _cell_pca(spark, root)
    var = scores.agg(F.var_samp("pc1").alias("v1"), F.var_samp("pc2").alias("v2")).first()
    rows = [
        (j + 1, name, fit.loadings[j][i], var[f"v{j + 1}"])
        for j in range(2) for i, name in enumerate(fit.features)
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained_variance double")
