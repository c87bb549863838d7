"""Outcome models: split, scale, fit one boosted regressor per health outcome, and report.

Two presets exist. The script's trains on the complete smoothed panel (392 features, 24 base
outcomes, life expectancy a feature). The notebook's trains on the plain yearly panel (98 features
including year, lat and lon, 27 outcomes including life expectancy). The scaled design is
written once as a table in the shared work folder and shared by every fit of a run; the trees of all outcomes grow side by side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from geopanel.functions.names import c
from geopanel.functions.random import seeded_normal
from geopanel.operators.boosting import Ensemble, fit_together
from geopanel.operators.clean import NOTEBOOK_TARGET_TERMS, SCRIPT_TARGET_TERMS, is_base_target, is_target
from geopanel.operators.metrics import regression_scores
from geopanel.operators.models import (
    BoostParams,
    assemble,
    first_tree_nodes,
    fit_per_target,
    top_importances,
)
from geopanel.operators import sampling as S
from geopanel.plans import panel as P
from geopanel.plans.context import StudyRun, study
from geopanel.session import materialize, new_path

SEED = 20240601
NOISE_SEED = 977
TARGET = "age-adjusted_rate"
# Rows of the dense design held per partition when fitting; keeps each task's share small at scale.
ROWS_PER_PARTITION = 50_000
MAX_CONCURRENT_FITS = 16


@dataclass(frozen=True)
class ModelSpec:
    """What a run fits: preset rows and roles, split, boosting parameters and feature noise."""

    preset: str = "script"             # 'script' (smoothed panel) or 'notebook' (plain panel)
    split: str = "stratified"          # 'stratified' by cell, or 'whole_cell' holdout
    pct: float = 0.2
    seed: int = SEED
    params: BoostParams = field(default_factory=BoostParams)
    feature_noise: float = 0.0         # sigma of Gaussian noise added to scaled train features
    noise_seed: int = NOISE_SEED
    features: tuple[str, ...] | None = None  # explicit feature list (default: all non-targets)


class OutcomeRun:
    """Design, fits and result tables of one :class:`ModelSpec` over one study run."""

    def __init__(self, run: StudyRun, spec: ModelSpec):
        self.run, self.spec = run, spec
        self.rows = run.ema_features() if spec.preset == "script" else run.panel()
        terms = SCRIPT_TARGET_TERMS if spec.preset == "script" else NOTEBOOK_TARGET_TERMS
        values = [n for n in self.rows.columns if n not in P.KEYS]
        self.targets = [n for n in values if is_target(n, terms)]
        candidates = values if spec.preset == "script" else list(self.rows.columns)
        default = [n for n in candidates if n not in self.targets]
        self.features = list(spec.features) if spec.features is not None else default
        self.base_targets = [t for t in self.targets if is_base_target(t)]
        self.labels = {t: f"y{i}" for i, t in enumerate(self.targets)}

    # split and design ---------------------------------------------------------
    def split_rows(self) -> DataFrame:
        """Every complete row with ``is_test``."""
        rows = self.rows
        if self.spec.split == "stratified":
            return S.stratified_split(rows, P.KEYS, P.CELL, self.spec.pct, self.spec.seed)
        if self.spec.split == "whole_cell":
            return S.group_holdout(rows, P.CELL, self.spec.pct, self.spec.seed)
        raise ValueError(f"unknown split {self.spec.split!r}")

    def _scales(self, split: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
        train = split.where(~F.col("is_test"))
        scales = S.max_abs(train, self.features + self.targets)
        return {n: scales[n] for n in self.features}, {n: scales[n] for n in self.targets}

    def design(self) -> DataFrame:
        """Keys, ``is_test``, a ``features`` vector of scaled features and scaled targets ``y<i>``.

        Scales come from train rows only; optional feature noise touches train rows only.
        """
        def build() -> DataFrame:
            split = materialize(self.run.spark, self.split_rows(), "split")
            sx, sy = self._scales(split)
            xs = [c(n).cast("double") / F.lit(sx[n]) for n in self.features]
            if self.spec.feature_noise > 0:
                xs = [
                    F.when(~F.col("is_test"), S.jitter(x, self.spec.feature_noise, self.spec.noise_seed, f"x:{n}", P.KEYS))
                    .otherwise(x)
                    for n, x in zip(self.features, xs)
                ]
            ys = [(c(t).cast("double") / F.lit(sy[t])).alias(self.labels[t]) for t in self.targets]
            aliases = [f"f{i}" for i in range(len(self.features))]
            scaled = split.select(*P.KEYS, "is_test", *[x.alias(a) for x, a in zip(xs, aliases)], *ys)
            vec = VectorAssembler(inputCols=aliases, outputCol="features", handleInvalid="error").transform(scaled)
            vec = vec.select(*P.KEYS, "is_test", "features", *self.labels.values())
            n = split.count()
            width = len(self.features) + len(self.targets)
            parts = max(1, math.ceil(n * max(1, width // 100) / ROWS_PER_PARTITION))
            return materialize(self.run.spark, vec.repartition(parts, *P.CELL), "design")

        return self.run.memo(("design", self.design_key), build)

    @property
    def design_key(self) -> tuple:
        """Everything the design depends on (boosting parameters do not)."""
        s = self.spec
        return (s.preset, s.split, s.pct, s.seed, s.feature_noise, s.noise_seed, s.features)

    def training_matrix(self) -> DataFrame:
        """The design with targets under their panel names."""
        d = self.design()
        return d.select(*P.KEYS, "is_test", "features", *[F.col(self.labels[t]).alias(t) for t in self.targets])

    # fits and results -----------------------------------------------------------
    def models(self, targets: list[str]) -> dict:
        """A separate MLlib model for each of ``targets``, for jobs that look into one model."""
        def build():
            train = self.design().where(~F.col("is_test"))
            sc = self.run.spark.sparkContext
            par = max(1, min(MAX_CONCURRENT_FITS, 2 * sc.defaultParallelism, len(targets)))
            return fit_per_target(train, [self.labels[t] for t in targets], self.spec.params, par)

        return self.run.memo(("models", self.spec, tuple(targets)), build)

    def ensembles(self) -> dict[str, Ensemble]:
        """The boosted trees of every base target, grown side by side."""
        def build() -> dict[str, Ensemble]:
            p = self.spec.params
            train = self.design().where(~F.col("is_test"))
            fits = fit_together(train, [self.labels[t] for t in self.base_targets], p.n_trees, p.depth, p.rate, p.max_bins)
            return {t: fits[self.labels[t]] for t in self.base_targets}

        return self.run.memo(("ensembles", self.spec), build)

    def predictions(self) -> DataFrame:
        """``(year, lat, lon, target, actual, predicted)`` for every test row and base target.

        Every model adds its prediction in one pass over the test rows, which are then
        turned into one row per (test row, target).
        """
        def build() -> DataFrame:
            ensembles = self.ensembles()
            kept = [*P.KEYS, *[self.labels[t] for t in ensembles]]
            test = self.design().where(F.col("is_test")).select(*kept, vector_to_array("features").alias("features"))

            def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    if len(batch):
                        x = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
                        found = pa.array(list(np.array([e.predict(x) for e in ensembles.values()]).T))
                        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], found], [*kept, "predicted"])

            schema = StructType([*test.select(*kept).schema, StructField("predicted", ArrayType(DoubleType()))])
            scored = test.mapInArrow(predict, schema)
            pairs = [x for i, t in enumerate(ensembles) for x in (F.lit(t), F.col(self.labels[t]), F.get("predicted", F.lit(i)))]
            out = scored.select(*P.KEYS, F.stack(F.lit(len(ensembles)), *pairs).alias("target", "actual", "predicted"))
            return materialize(self.run.spark, out, "predictions")

        return self.run.memo(("predictions", self.spec), build)

    def metrics(self) -> DataFrame:
        return regression_scores(self.predictions())

    def noisy_prediction_metrics(self, sigma: float = 0.05, seed: int = NOISE_SEED) -> DataFrame:
        """Scores after adding seeded Gaussian noise of sd ``sigma`` to every test prediction."""
        pred = self.predictions()
        noise = F.lit(float(sigma)) * seeded_normal(seed, "prediction", F.col("target"), *[F.col(k) for k in P.KEYS])
        return regression_scores(pred.withColumn("predicted", F.col("predicted") + noise))

    def importances(self) -> DataFrame:
        rows = [
            (target, feature, float(share))
            for target, ensemble in self.ensembles().items()
            for feature, share in zip(self.features, ensemble.importances(len(self.features)), strict=True)
        ]
        return self.run.spark.createDataFrame(rows, "target string, feature string, importance double")

    def top_features(self, n: int = 5) -> DataFrame:
        return top_importances(self.importances(), n)


def outcome_run(spark: SparkSession, root: str, spec: ModelSpec | None = None,
                panel_path: str | None = None) -> OutcomeRun:
    """The memoised fits of ``spec``; the panel is loaded or built through ``panel_path``."""
    run = study(spark, root, panel_path)
    spec = spec or ModelSpec()
    return run.memo(("outcome_run", spec), lambda: OutcomeRun(run, spec))


SCRIPT = ModelSpec()
NOTEBOOK = ModelSpec(preset="notebook")
HOLDOUT = ModelSpec(split="whole_cell")


# ---------------------------------------------------------------- jobs


def split_quotas(spark: SparkSession, root: str, pct: float = 0.2) -> DataFrame:
    """Rows of each cell that go to training and to test in the stratified split."""
    return S.stratum_quotas(study(spark, root).ema_features(), P.CELL, pct)


def stratified_split(spark: SparkSession, root: str, pct: float = 0.2, seed: int = SEED) -> DataFrame:
    """Each complete smoothed-panel row with its side, stratified by cell and seeded."""
    run = outcome_run(spark, root, replace(SCRIPT, pct=pct, seed=seed))
    return run.split_rows().select(*P.KEYS, "is_test")


def whole_cell_holdout(spark: SparkSession, root: str, pct: float = 0.2, seed: int = SEED) -> DataFrame:
    """Each complete smoothed-panel row with its side; every cell lies wholly on one side."""
    run = outcome_run(spark, root, replace(HOLDOUT, pct=pct, seed=seed))
    return run.split_rows().select(*P.KEYS, "is_test")


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Keys, test flag, scaled feature vector and scaled targets of the script's design."""
    return outcome_run(spark, root, SCRIPT).training_matrix()


def outcome_models(spark: SparkSession, root: str, panel_path: str | None = None) -> DataFrame:
    """Test MSE and R^2 of one boosted model per base outcome (script preset).

    The panel is loaded from ``panel_path`` when saved there, else built (and saved there).
    """
    return outcome_run(spark, root, SCRIPT, panel_path).metrics()


def outcome_top_features(spark: SparkSession, root: str) -> DataFrame:
    """The five most important features of each script outcome model."""
    return outcome_run(spark, root, SCRIPT).top_features()


def outcome_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every feature in every script outcome model."""
    return outcome_run(spark, root, SCRIPT).importances()


def outcome_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of every script outcome model next to the actual scaled values."""
    return outcome_run(spark, root, SCRIPT).predictions()


def prediction_noise_scores(spark: SparkSession, root: str) -> DataFrame:
    """Script model scores after adding N(0, 0.05) noise to their test predictions."""
    return outcome_run(spark, root, SCRIPT).noisy_prediction_metrics(0.05)


def holdout_outcome_models(spark: SparkSession, root: str) -> DataFrame:
    """Script models scored on whole held-out cells."""
    return outcome_run(spark, root, HOLDOUT).metrics()


def notebook_outcome_models(spark: SparkSession, root: str) -> DataFrame:
    """Notebook preset: plain panel, life expectancy an outcome, keys among the features."""
    return outcome_run(spark, root, NOTEBOOK).metrics()


def notebook_top_features(spark: SparkSession, root: str) -> DataFrame:
    return outcome_run(spark, root, NOTEBOOK).top_features()


def notebook_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    return outcome_run(spark, root, NOTEBOOK).importances()


def noise_robustness(spark: SparkSession, root: str, sigma: float = 0.01) -> DataFrame:
    """Notebook models refitted on train features jittered by N(0, sigma), scored on clean test rows."""
    clean = outcome_run(spark, root, NOTEBOOK).metrics()
    noisy = outcome_run(spark, root, replace(NOTEBOOK, feature_noise=sigma)).metrics()
    return clean.join(
        noisy.select("target", F.col("mse").alias("noisy_mse"), F.col("r2").alias("noisy_r2")), "target"
    ).select("target", "mse", "r2", "noisy_mse", "noisy_r2")


def best_tree_nodes(spark: SparkSession, root: str, levels: int = 3) -> DataFrame:
    """The first tree of the notebook model for the age-adjusted rate, refitted at depth ``levels``."""
    spec = replace(NOTEBOOK, params=replace(NOTEBOOK.params, depth=levels))
    run = outcome_run(spark, root, spec)
    model = run.models([TARGET])[run.labels[TARGET]]
    return first_tree_nodes(spark, model, run.features, new_path(spark, "tree"))


def unreported_rate_estimates(spark: SparkSession, root: str, params: BoostParams | None = None, pct: float = 0.2, seed: int = SEED) -> DataFrame:
    """Estimated age-adjusted cancer rate of cell-years with air, release and life expectancy data but no cancer report.

    A boosted model learns the rate of all panel rows from their air, release and life expectancy columns. ``error`` is
    the root mean squared error of such a model on whole cells that it was not fitted on; it is null if none is left to
    fit on. Both are in the rate's own unit. An empty panel gives no rows.
    """
    run, params = study(spark, root), params or BoostParams()
    blocks = [run.air_grid(), run.release_grid(), run.life_grid()]
    features = [n for block in blocks for n in block.columns if n not in P.KEYS]
    covered = blocks[0].join(blocks[1], P.KEYS).join(blocks[2], P.CELL)
    missing = assemble(covered.join(run.incidence_grid(), P.KEYS, "left_anti"), features, keep=P.KEYS)

    split = S.group_holdout(run.panel(), P.CELL, pct, seed)
    rows = materialize(spark, assemble(split.withColumn("rate", c(TARGET)), features, keep=["is_test", "rate"]), "rate-design")
    sizes = {r.is_test: r["count"] for r in rows.groupBy("is_test").count().collect()}
    if not sizes:
        return spark.createDataFrame([], "year int, lat int, lon int, estimated_rate double, error double")
    fits = {"all": rows, "train": rows.where(~F.col("is_test"))} if False in sizes else {"all": rows}
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        models = dict(zip(fits, pool.map(inheritable_thread_target(lambda df: params.estimator("rate").fit(df)), fits.values()), strict=True))
    error = None
    if "train" in models:
        missed = models["train"].transform(rows.where("is_test")).select(F.avg((F.col("prediction") - F.col("rate")) ** 2))
        error = math.sqrt(missed.first()[0])
    return models["all"].transform(missing).select(*P.KEYS, F.col("prediction").alias("estimated_rate"), F.lit(error).cast("double").alias("error"))
