"""Raw file feeds and job outputs.

The study's raw feeds are folders of CSV files whose headers may differ in column order, a
tab-separated incidence export, a JSON gazetteer and a pipe-separated corrections file. Outputs are
the merged panel, the refreshed gazetteer and the list of places that could not be resolved.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.functions.scalar import strip_all, unpack_coordinates

# Text that pandas' CSV reader treats as missing by default; the feeds were written for it.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def _missing_to_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(c(n).isin(*MISSING_TOKENS), F.lit(None)).otherwise(c(n)).alias(n) for n in df.columns]
    )


def _list_files(spark: SparkSession, folder: str, glob: str) -> list[str]:
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path")
    )
    return sorted(r.path for r in listing.collect())


def scan_csv_dir(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Read every ``*.csv`` file directly in ``folder``, each under its own header.

    Spark's CSV reader binds columns by position across files, so files are grouped by header and
    the groups stacked by column name; a column absent from a group is null there. All values are
    strings, with pandas' missing-value tokens read as null. An empty folder is an error.
    """
    files = _list_files(spark, folder, "*.csv")
    if not files:
        raise FileNotFoundError(f"no .csv files in {folder}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in files:
        header = tuple(spark.read.option("header", True).option("sep", sep).csv(path).columns)
        groups.setdefault(header, []).append(path)
    parts = [
        spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True).csv(paths)
        for paths in groups.values()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return _missing_to_null(out)


def scan_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read one delimited file with a header; values are strings, missing tokens null."""
    return _missing_to_null(
        spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True).csv(path)
    )


def scan_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read one tab-separated export with a header."""
    return scan_csv(spark, path, sep="\t")


def scan_gazetteer(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a gazetteer as ``(query, lat, lon)``.

    ``fmt='json'`` reads one JSON object mapping place to ``[lat, lon]`` (the cache format);
    ``fmt='parquet'`` reads a table written by :func:`sink_gazetteer`. By default a path ending in
    ``.json`` is JSON and anything else Parquet.
    """
    fmt = fmt or ("json" if path.rstrip("/").lower().endswith(".json") else "parquet")
    if fmt == "parquet":
        table = spark.read.parquet(path)
        return table.select("query", F.col("lat").cast("double"), F.col("lon").cast("double"))
    text = spark.read.text(path, wholetext=True)
    entries = text.select(
        F.explode(F.from_json("value", "map<string,array<double>>")).alias("query", "coords")
    )
    lat, lon = unpack_coordinates(F.col("coords"))
    return entries.select("query", lat.alias("lat"), lon.alias("lon"))


def scan_overrides(spark: SparkSession, path: str) -> DataFrame:
    """Read a corrections file of ``raw | fixed`` lines as ``(line_no, line)``.

    Line numbers follow the file order, so that the latest correction of a key can win.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    ).where(strip_all(F.col("line")) != "")


def sink_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header."""
    df.write.mode("overwrite").option("header", True).csv(path)


def sink_gazetteer(gazetteer: DataFrame, path: str) -> None:
    """Write ``(query, lat, lon)`` to a new location; the previous cache stays where it was."""
    gazetteer.select("query", "lat", "lon").write.mode("errorifexists").parquet(path)


def sink_rejects(queries: DataFrame, path: str, column: str = "query") -> None:
    """Write unresolved place keys as text, one key per line."""
    queries.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)


def load_or_build(
    spark: SparkSession, path: str | None, build: Callable[[], DataFrame], save: bool = False
) -> DataFrame:
    """Return the panel saved below ``path`` when there is one, otherwise build it.

    With ``save`` the freshly built panel is written as a new version below ``path`` and read back, so later jobs
    start from the stored table. Only versions whose write was completed count, the newest first; what an
    interrupted run left is passed over.
    """
    saved = newest_version(spark, path) if path else None
    if saved:
        return spark.read.parquet(saved)
    panel = build()
    if path and save:
        return spark.read.parquet(save_version(panel, path))
    return panel


def save_version(table: DataFrame, path: str) -> str:
    """Write ``table`` as the newest version below ``path`` and return where."""
    version = f"{path.rstrip('/')}/version-{time.time_ns()}"
    table.write.mode("errorifexists").parquet(version)
    return version


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version below ``path``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(marks)
    return max((f.getPath().getParent().toString() for f in found or ()), default=None)
