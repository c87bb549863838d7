"""Gazetteer lookups and maintenance: resolving place keys to coordinates by equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.functions.scalar import strip_all, unpack_coordinates

def places_table(places: DataFrame) -> DataFrame:
    """Place cache ``(query, coords)`` as ``(query, lat, lon)``, exactly as stored."""
    lat, lon = unpack_coordinates(F.col("coords"))
    return places.select("query", lat.alias("lat"), lon.alias("lon"))


def geocoder_hits(answers: DataFrame) -> DataFrame:
    """Geocoder answers that found the place: non-null latitude and longitude."""
    return answers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "query", F.col("lat").cast("double"), F.col("lon").cast("double")
    )


def insert_if_absent(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add entries of ``new`` whose key ``old`` lacks; existing entries never change."""
    return old.unionByName(new.join(old.select("query"), "query", "left_anti"))


def resolver(places: DataFrame, answers: DataFrame) -> DataFrame:
    """Lookup table of the refreshed cache: cached coordinates first, else a geocoder hit."""
    return insert_if_absent(places_table(places), geocoder_hits(answers))


def geocode_lookup(df: DataFrame, key: str, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``lat``/``lon`` by exact, case-sensitive match of ``key`` against ``lookup.query``.

    A miss gives null coordinates with ``how='left'``. Spark picks the join from the sizes in bytes.
    """
    side = lookup.select(F.col("query").alias("__q"), "lat", "lon")
    return df.join(side, c(key) == F.col("__q"), how).drop("__q")


def override_map(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, line)`` corrections into ``(raw, fixed)``.

    A line is split at its first ``|`` and both sides stripped of white space; lines without ``|``
    are ignored. When a raw key repeats, the line with the greatest ``line_no`` wins.
    """
    pos = F.instr("line", "|")
    parsed = lines.where(pos > 0).select(
        "line_no",
        strip_all(F.substring_index("line", "|", 1)).alias("raw"),
        strip_all(F.substring(F.col("line"), pos + 1, 1 << 20)).alias("fixed"),
    )
    return parsed.groupBy("raw").agg(F.max_by("fixed", "line_no").alias("fixed"))


def apply_overrides(df: DataFrame, key: str, overrides: DataFrame, out: str) -> DataFrame:
    """``out`` is the corrected key where ``overrides`` has one for ``key``, else ``key``."""
    side = overrides.select(F.col("raw").alias("__raw"), F.col("fixed").alias("__fixed"))
    joined = df.join(side, c(key) == F.col("__raw"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__fixed"), c(key))).drop("__raw", "__fixed")


def uncached_places(needed: DataFrame, cache: DataFrame) -> DataFrame:
    """Needed place keys (``query``) that the cache lacks."""
    return needed.select("query").distinct().join(cache.select("query"), "query", "left_anti")


def refresh_gazetteer(cache: DataFrame, needed: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring a ``(query, lat, lon)`` cache up to date for the ``needed`` keys.

    Only keys missing from the cache are looked up in ``answers``; hits are added and cached
    entries never change. Returns ``(refreshed, rejects)``, rejects being the needed keys that
    stay unresolved. Misses are not cached, so a later run looks them up again.
    """
    missing = uncached_places(needed, cache)
    found = missing.join(geocoder_hits(answers), "query", "inner")
    refreshed = cache.select("query", "lat", "lon").unionByName(found)
    rejects = missing.join(found.select("query"), "query", "left_anti")
    return refreshed, rejects
