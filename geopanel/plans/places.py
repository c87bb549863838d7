"""Jobs about place resolution: the gazetteer, metro names and the keys the feeds need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions.scalar import place_key
from geopanel.operators.geo import (
    geocoder_hits,
    override_map as parse_override_map,
    places_table,
    refresh_gazetteer as refresh,
)
from geopanel.plans import panel as P
from geopanel.plans.context import study
from geopanel.session import kept_path, materialize, new_path
from geopanel.sources.files import newest_version, save_version, scan_gazetteer, sink_gazetteer, sink_rejects
from geopanel.sources.tables import table_state


def gazetteer_table(spark: SparkSession, root: str) -> DataFrame:
    """The place cache as ``(query, lat, lon)``, every entry exactly as stored."""
    return places_table(study(spark, root).tables.places)


def override_map(spark: SparkSession, root: str) -> DataFrame:
    """Manual metro corrections as a ``raw -> fixed`` map; the latest line of a raw key wins."""
    return parse_override_map(study(spark, root).tables.overrides)


def metro_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw metro name with its normalised key, corrected key and coordinates."""
    run = study(spark, root)
    keys = P.metro_keys(run.tables.incidence, run.overrides())
    lookup = run.lookup().select(F.col("query").alias("lookup_key"), "lat", "lon")
    return keys.join(lookup, "lookup_key", "left").select("msa", "metro_key", "lookup_key", "lat", "lon")


def needed_keys(spark: SparkSession, root: str) -> DataFrame:
    """``(feed, query)`` for every place key a feed looks up.

    air: county keys of the air feed as spelled; life: county keys of the tract rows the life
    grid keeps; incidence: corrected metro keys of the incidence rows the incidence grid keeps.
    """
    run = study(spark, root)
    air = run.air_summary().select(place_key(F.col("state_name"), F.col("county_name")).alias("query"))
    life = P.life_county_means(run.tables.life).select(
        place_key(F.col("state"), F.col("county")).alias("query")
    )
    incidence = P.incidence_rows(run.tables.incidence, run.overrides(), run.sites()).select(
        F.col("lookup_key").alias("query")
    )
    parts = [
        air.where(F.col("query").isNotNull()).distinct().withColumn("feed", F.lit("air")),
        life.where(F.col("query").isNotNull()).distinct().withColumn("feed", F.lit("life")),
        incidence.where(F.col("query").isNotNull()).distinct().withColumn("feed", F.lit("incidence")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("feed", "query")


def uncached_places(spark: SparkSession, root: str) -> DataFrame:
    """Needed keys the cache lacks, and whether the geocoder answers can fill each."""
    run = study(spark, root)
    needed = needed_keys(spark, root).select("query").distinct()
    missing = needed.join(run.tables.places.select("query"), "query", "left_anti")
    hits = geocoder_hits(run.tables.geocoder).select("query", F.lit(True).alias("in_geocoder"))
    return missing.join(hits, "query", "left").select(
        "query", F.coalesce(F.col("in_geocoder"), F.lit(False)).alias("in_geocoder")
    )


def unresolved_places(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """``(feed, query)`` for needed keys that neither the cache nor the geocoder can place.

    The rejects of all feeds are written together as text, one key per line in one folder per feed
    (``<rejects_path>/feed=<feed>``, default a fresh folder under the session's work folder), so no
    feed's list overwrites another's.
    """
    run = study(spark, root)
    unresolved = needed_keys(spark, root).join(run.lookup().select("query"), "query", "left_anti")
    found = materialize(spark, unresolved.select("feed", "query"), "unresolved")
    path = rejects_path or new_path(spark, "rejects")
    found.select(F.col("query").alias("value"), "feed").write.mode("errorifexists").partitionBy("feed").text(path)
    return found


def refresh_gazetteer(
    spark: SparkSession, root: str, cache_path: str | None = None, out_path: str | None = None
) -> DataFrame:
    """Bring the place cache up to date for every needed key, adding only new geocoder hits.

    The refreshed cache is kept in the work folder, and the next run starts from it, also in another application, as long
    as ``places`` and ``geocoder_results`` are unchanged. So only keys still missing are looked up. A refresh that was cut
    short is passed over. ``cache_path`` names another cache to start from (a table written by an earlier refresh), and
    ``out_path`` another place for the result. The old cache is left as it is. Keys still unresolved are written as text
    to a folder beside the result, whose name ends in ``_rejects``.
    """
    run = study(spark, root)
    kept = kept_path(spark, "gazetteer", *table_state(spark, root, ["places", "geocoder_results"]))
    start = cache_path or newest_version(spark, kept)
    cache = scan_gazetteer(spark, start) if start else places_table(run.tables.places)
    needed = needed_keys(spark, root).select("query").distinct()
    refreshed, rejects = refresh(cache, needed, run.tables.geocoder)
    if out_path:
        sink_gazetteer(refreshed, out_path)
    else:
        out_path = save_version(refreshed.select("query", "lat", "lon"), kept)
    sink_rejects(rejects, out_path.rstrip("/").replace("/version-", "/missing-") + "_rejects")
    return scan_gazetteer(spark, out_path)
