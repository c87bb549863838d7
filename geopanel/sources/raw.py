"""Convert the study's raw feed files into the feed tables the jobs read.

The raw layout is a folder of release CSVs with numbered headers (``"5. 5.1 - FUGITIVE AIR"``), a
folder of air-quality CSVs, a tab-separated incidence export, a tract life-expectancy CSV, a JSON
gazetteer and a pipe-separated corrections file. :func:`ingest_raw_feeds` cleans the headers, casts
every column to its table type and writes each table as Parquet under an output root, so that every
job can then run on ``(spark, out_root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.operators.clean import rename_columns, snake_case_headers, strip_header_prefixes
from geopanel.sources.files import scan_csv, scan_csv_dir, scan_gazetteer, scan_overrides, scan_tsv

# Raw release header renamed after prefix stripping (the export abbreviates "waste").
RELEASE_RENAMES = {"production wste (8.1-8.7)": "production waste"}

# Table column types; release measures are doubles.
AIR_TYPES = {"aqi": "int", "sites_reporting": "int", "received_at": "timestamp"}
RELEASE_TYPES = {"year": "int", "latitude": "double", "longitude": "double", "report_id": "long"}
INCIDENCE_TYPES = {"year": "int", "year_code": "int", "count": "long", "population": "long", "age_adjusted_rate": "double"}
LIFE_TYPES = {"life_expectancy": "double", "life_expectancy_standard_error": "double"}
RELEASE_TEXT = {"facility_id", "facility_name", "city", "county", "state", "industry_sector", "chemical",
                "cas_number", "carcinogen", "unit_of_measure"}


def _table_names(names: list[str]) -> list[str]:
    """Snake case with hyphens as underscores, the spelling of the feed tables."""
    return [n.replace("-", "_") for n in snake_case_headers(names)]


def _cast(df: DataFrame, types: dict[str, str], default: str | None = None, keep_text: set[str] = frozenset()) -> DataFrame:
    cols = []
    for n in df.columns:
        t = types.get(n) or (None if n in keep_text else default)
        cols.append(c(n).cast(t).alias(n) if t else c(n))
    return df.select(*cols)


def release_table(raw: DataFrame) -> DataFrame:
    """Raw release rows with numbered headers -> the release table's columns and types."""
    stripped = raw.toDF(*strip_header_prefixes(raw.columns))
    renamed = rename_columns(stripped, RELEASE_RENAMES)
    named = renamed.toDF(*_table_names(renamed.columns))
    return _cast(named, RELEASE_TYPES, default="double", keep_text=RELEASE_TEXT)


def air_table(raw: DataFrame) -> DataFrame:
    """Raw air rows (``State Name``, ``county Name``, ``Date``, ``AQI``, ...) -> the air table."""
    return _cast(raw.toDF(*_table_names(raw.columns)), AIR_TYPES)


def incidence_table(raw: DataFrame) -> DataFrame:
    """Raw incidence export (``Year``, ``Leading Cancer Sites``, ``MSA``, ...) -> the incidence table."""
    return _cast(raw.toDF(*_table_names(raw.columns)), INCIDENCE_TYPES)


def life_table(raw: DataFrame) -> DataFrame:
    """Raw tract rows (``State``, ``County``, ``Life Expectancy``, ...) -> the life table."""
    return _cast(raw.toDF(*_table_names(raw.columns)), LIFE_TYPES)


def ingest_raw_feeds(
    spark: SparkSession,
    out_root: str,
    release_dir: str,
    air_dir: str,
    incidence_path: str,
    life_path: str,
    gazetteer_path: str,
    overrides_path: str,
    geocoder_path: str | None = None,
) -> None:
    """Write the seven feed tables under ``out_root`` from the raw files.

    ``geocoder_path`` is an optional Parquet table of fresh geocoder answers
    ``(query, lat, lon, looked_up_at)``; without it the answers table is empty.
    """
    root = out_root.rstrip("/")
    release_table(scan_csv_dir(spark, release_dir)).write.parquet(f"{root}/release_reports.parquet")
    air_table(scan_csv_dir(spark, air_dir)).write.parquet(f"{root}/air_daily.parquet")
    incidence_table(scan_tsv(spark, incidence_path)).write.parquet(f"{root}/cancer_incidence.parquet")
    life_table(scan_csv(spark, life_path)).write.parquet(f"{root}/life_tracts.parquet")
    gaz = scan_gazetteer(spark, gazetteer_path, "json")
    gaz.select("query", F.array("lat", "lon").alias("coords")).write.parquet(f"{root}/places.parquet")
    scan_overrides(spark, overrides_path).write.parquet(f"{root}/metro_overrides.parquet")
    if geocoder_path:
        answers = spark.read.parquet(geocoder_path)
    else:
        answers = spark.createDataFrame([], "query string, lat double, lon double, looked_up_at timestamp")
    answers.write.parquet(f"{root}/geocoder_results.parquet")
