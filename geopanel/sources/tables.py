"""The feed tables, stored as one Parquet dataset per table under a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``.

    Columns are pruned and filters pushed into the Parquet scan by the optimizer, so callers select
    only what they use.
    """
    return spark.read.parquet(table_path(root, name))


def table_files(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of every file behind the tables ``names``; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return files.load([table_path(root, t) for t in names]).select("path", "length", "modificationTime")


def table_state(spark: SparkSession, root: str, names: Sequence[str]) -> tuple[str, ...]:
    """A value that changes whenever a file behind the tables ``names`` is added, removed or changed."""
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(str(v) for v in table_files(spark, root, names).agg(F.count("*"), F.sum("length"), F.max("modificationTime"), F.sum(one)).first())


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files, with the columns that it has now.

    The path is written as a pattern because a stream takes a single file only that way.
    """
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
    return reader.parquet(f"{root.rstrip('/')}/{name}.{{parquet}}")
