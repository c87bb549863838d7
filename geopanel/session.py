"""Session settings the jobs rely on: a shared work folder and adaptive execution."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, saved models and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and the master is local
    (a test or a laptop run) does the library choose a private temporary folder; on a cluster an
    unset checkpoint folder is an error, because a machine-local folder would not survive the loss
    of that machine.
    """
    sc = spark.sparkContext
    current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not current:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a shared folder of the cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="geopanel-"))
        current = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below :func:`work_dir` for one output of one run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def kept_path(spark: SparkSession, name: str, *key: object) -> str:
    """The path below :func:`work_dir` where every run finds what was kept under ``name`` for ``key``.

    It outlives the application where the cluster names the work folder; a private temporary folder does not.
    """
    return f"{work_dir(spark)}/{name}-{hashlib.sha256(repr(key).encode()).hexdigest()[:20]}"


def ensure_adaptive(spark: SparkSession) -> None:
    """Turn on adaptive execution (runtime join strategy, partition coalescing, skew splits), and hand rows to Python in
    batches of a few megabytes, so that whole texts do not fill an executor's memory."""
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
        ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)),
    ):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared work folder and read it back.

    This cuts the lineage (a lost executor recomputes from these files, not from the raw feeds),
    computes the input exactly once, and lets later reads prune columns and push filters.
    """
    path = new_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
