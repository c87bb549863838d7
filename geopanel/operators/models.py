"""Model fitting on Spark MLlib: principal components, boosted trees per target, tree inspection.

Design matrices keep panel names out of MLlib (which rejects names such as ``defining_PM2.5``) by
aliasing columns to ``f0..fn``; results are mapped back to panel names as tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.functions.names import c


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus one dense vector column of ``cols`` in order."""
    aliased = df.select(*[c(k) for k in keep], *[c(n).cast("double").alias(f"f{i}") for i, n in enumerate(cols)])
    va = VectorAssembler(inputCols=[f"f{i}" for i in range(len(cols))], outputCol=out, handleInvalid="error")
    return va.transform(aliased).select(*[c(k) for k in keep], out)


# ---------------------------------------------------------------- principal components


@dataclass
class PcaFit:
    scores: DataFrame          # keep columns plus pc1..pck
    loadings: list[list[float]]  # per component, one loading per feature
    features: list[str]


def pca_scores(df: DataFrame, cols: Sequence[str], k: int = 2, keep: Sequence[str] = ()) -> PcaFit:
    """First ``k`` principal components of ``cols``, centred but not standardised.

    Each component's sign is fixed so that its largest-magnitude loading is positive (the first
    such loading on a tie). The covariance is aggregated across the cluster and only the
    ``len(cols)`` x ``len(cols)`` matrix is decomposed on the driver.
    """
    vec = assemble(df, cols, "raw", keep)
    centred = StandardScaler(withMean=True, withStd=False, inputCol="raw", outputCol="centred").fit(vec).transform(vec)
    model = PCA(k=k, inputCol="centred", outputCol="pcs").fit(centred)
    pc = model.pc.toArray()
    signs, loadings = [], []
    for j in range(k):
        col = [float(v) for v in pc[:, j]]
        top = max(range(len(col)), key=lambda i: (abs(col[i]), -i))
        s = -1.0 if col[top] < 0 else 1.0
        signs.append(s)
        loadings.append([s * v for v in col])
    arr = vector_to_array(F.col("pcs"))
    scores = model.transform(centred).select(
        *[c(n) for n in keep], *[(arr[j] * F.lit(signs[j])).alias(f"pc{j + 1}") for j in range(k)]
    )
    return PcaFit(scores, loadings, list(cols))


# ---------------------------------------------------------------- boosted trees


@dataclass(frozen=True)
class BoostParams:
    """Squared-loss gradient boosting: ``n_trees`` trees of depth ``depth`` with shrinkage ``rate``.

    Spark's boosting fits each later tree to twice the residual (the gradient of squared error), so
    a Spark step of ``rate / 2`` gives the usual shrinkage ``rate``.
    """

    n_trees: int = 200
    depth: int = 3
    rate: float = 0.1
    max_bins: int = 128
    seed: int = 0

    def estimator(self, label: str, features: str = "features") -> GBTRegressor:
        return GBTRegressor(
            featuresCol=features, labelCol=label, predictionCol="prediction", lossType="squared",
            maxIter=self.n_trees, maxDepth=self.depth, stepSize=self.rate / 2.0, subsamplingRate=1.0,
            featureSubsetStrategy="all", maxBins=self.max_bins, minInstancesPerNode=1, seed=self.seed,
            cacheNodeIds=False, checkpointInterval=10,
        )


def fit_per_target(train: DataFrame, labels: Sequence[str], params: BoostParams, parallelism: int = 4,
                   features: str = "features") -> dict[str, GBTRegressionModel]:
    """One independent boosted model per label column, fitted concurrently on a shared design.

    Each fit is a distributed MLlib job; running several at once keeps the cluster busy while one
    fit waits between its per-level aggregations.
    """
    def fit(label: str) -> tuple[str, GBTRegressionModel]:
        return label, params.estimator(label, features).fit(train)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(labels)))) as pool:
        return dict(pool.map(inheritable_thread_target(fit), labels))


def importances_rows(models: dict[str, GBTRegressionModel], label_names: dict[str, str],
                     feature_names: Sequence[str]) -> list[tuple[str, str, float]]:
    """``(target, feature, importance)`` for every model and feature; importances sum to 1 per model."""
    rows = []
    for label, model in models.items():
        vec = model.featureImportances.toArray()
        rows += [(label_names[label], feature_names[i], float(vec[i])) for i in range(len(feature_names))]
    return rows


def top_importances(importances: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest importances per target, rank 1 largest, ties to the greater feature name."""
    w = Window.partitionBy("target").orderBy(F.col("importance").desc(), F.col("feature").desc())
    return importances.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "target", "rank", "feature", "importance"
    )


def first_tree_nodes(spark: SparkSession, model: GBTRegressionModel, feature_names: Sequence[str], path: str) -> DataFrame:
    """Nodes of the ensemble's first tree as a table.

    The model is saved to ``path`` and its node data read back as Parquet; node ids there are
    pre-order with the left child first and the root 0. Columns: node_id, parent_id, depth,
    is_leaf, feature, threshold (rows with value <= threshold go left), n_rows (training rows
    reaching the node) and value (the node's prediction). A tree of depth d has at most
    2^(d+1) - 1 nodes; that parameter-sized list is read on the driver to link parents.
    """
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").where(F.col("treeID") == 0).select("nodeData.*")
    count = F.col("rawCount") if "rawCount" in nodes.columns else F.col("impurityStats")[0]
    rows = nodes.select(
        F.col("id").cast("int").alias("id"),
        F.col("leftChild").cast("int").alias("left"),
        F.col("rightChild").cast("int").alias("right"),
        F.col("prediction").cast("double").alias("value"),
        count.cast("long").alias("n_rows"),
        F.col("split.featureIndex").cast("int").alias("fidx"),
        F.get(F.col("split.leftCategoriesOrThreshold"), 0).cast("double").alias("threshold"),
    ).collect()
    by_id = {r.id: r for r in rows}
    parent: dict[int, int | None] = {0: None}
    depth: dict[int, int] = {0: 0}
    stack = [0]
    while stack:
        n = by_id[stack.pop()]
        if n.left >= 0:
            for child in (n.left, n.right):
                parent[child], depth[child] = n.id, depth[n.id] + 1
                stack.append(child)
    out = []
    for i in sorted(depth):
        n = by_id[i]
        leaf = n.left < 0
        out.append((
            i, parent[i], depth[i], leaf, None if leaf else feature_names[n.fidx],
            None if leaf else n.threshold, int(n.n_rows), n.value,
        ))
    schema = ("node_id int, parent_id int, depth int, is_leaf boolean, feature string, "
              "threshold double, n_rows bigint, value double")
    return spark.createDataFrame(out, schema)
