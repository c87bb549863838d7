"""Jobs about where and when people are exposed: releases near metro areas, and runs of days with unhealthy air."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.plans.places import metro_resolution
from geopanel.sources.tables import read_table
from geopanel.streaming.air import readings_in_force

EARTH_RADIUS_KM = 6371.0088
UNHEALTHY_ABOVE = 100


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in kilometres between two positions in degrees."""
    north, east = F.sin(F.radians(other_lat - lat) / 2), F.sin(F.radians(other_lon - lon) / 2)
    part = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _cube(lat: Column, lon: Column, side_km: float) -> list[Column]:
    """The cube of space that holds a position on the globe, as three whole numbers."""
    ring = F.cos(F.radians(lat))
    axes = ring * F.cos(F.radians(lon)), ring * F.sin(F.radians(lon)), F.sin(F.radians(lat))
    return [F.floor(axis * EARTH_RADIUS_KM / side_km) for axis in axes]


def near_pairs(centres: DataFrame, points: DataFrame, km: float, on: list[str]) -> DataFrame:
    """Each row of ``centres`` with each row of ``points`` that agrees in ``on`` and lies at most ``km`` away.

    Centres have ``lat`` and ``lon``, points ``latitude`` and ``longitude``. Space is cut into cubes of ``km``, so a near
    point is in the centre's cube or one beside it. Only centres are copied to the cubes around them; the join is on equal
    cubes. Neither the poles nor the 180° meridian need rules of their own.
    """
    side = km * 1.001  # keeps a point at exactly the allowed distance within one cube in spite of rounding
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = centres
    for name, value in zip("xyz", _cube(F.col("lat"), F.col("lon"), side), strict=True):
        around = around.withColumn(f"near_{name}", value)
    for name in "xyz":
        around = around.withColumn("step", F.explode(steps)).withColumn(f"near_{name}", F.col(f"near_{name}") + F.col("step")).drop("step")
    x, y, z = _cube(F.col("latitude"), F.col("longitude"), side)
    placed = points.withColumns({"near_x": x, "near_y": y, "near_z": z})
    pairs = placed.join(around, [*on, "near_x", "near_y", "near_z"]).drop("near_x", "near_y", "near_z")
    return pairs.where(distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")) <= km)


def metro_exposure(spark: SparkSession, root: str, km: float = 100.0) -> DataFrame:
    """Toxic releases within ``km`` of each metro area per year, beside its age-adjusted cancer rate.

    Distances start at the metro's own coordinates, so grid borders play no part. A report counts in full for every metro
    it is near to; reports at latitude and longitude 0 have no known position. ``n_facilities`` and ``total_releases`` are 0
    where no report is near. Metro areas without coordinates are left out.
    """
    complete = read_table(spark, root, "cancer_incidence").select("msa", "year", "count", "population", "age_adjusted_rate").dropna()
    rates = complete.groupBy("msa", F.col("year").cast("int").alias("year")).agg(F.sum(F.col("age_adjusted_rate").cast("double")).alias("age_adjusted_rate"))
    placed = metro_resolution(spark, root).select("msa", "lat", "lon").dropna()
    metros = rates.join(placed, "msa")

    reports = read_table(spark, root, "release_reports").where("latitude != 0 or longitude != 0")
    sums = reports.groupBy(F.col("year").cast("int").alias("year"), "latitude", "longitude", "facility_id").agg(F.sum(F.col("total_releases").cast("double")).alias("amount"))
    near = near_pairs(metros.select("msa", "year", "lat", "lon"), sums, km, ["year"])
    found = near.groupBy("msa", "year").agg(F.count_distinct("facility_id").alias("n_facilities"), F.sum("amount").alias("total_releases"))
    return metros.join(found, ["msa", "year"], "left").select(
        "msa", "year", F.coalesce("n_facilities", F.lit(0)).alias("n_facilities"), F.coalesce("total_releases", F.lit(0.0)).alias("total_releases"), "age_adjusted_rate"
    )


def unhealthy_air_episodes(spark: SparkSession, root: str, above: int = UNHEALTHY_ABOVE) -> DataFrame:
    """Every unbroken run of days on which a county's air index was greater than ``above``.

    A day's index is the greatest of its readings in force, so late revisions replace what they revise. A day without
    readings ends a run. Each spelling of a county is its own county, and rows without a calendar date are left out.
    Readings shrink to one row per county and day before a county's days come together.
    """
    county = ["state_name", "county_name"]
    rows = read_table(spark, root, "air_daily").where(F.col("date").rlike(r"^\d{4}-\d\d-\d\d$"))
    day = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    days = readings_in_force(rows).groupBy(*county, day.alias("day")).agg(F.max("version.aqi").alias("aqi")).where(F.col("day").isNotNull() & (F.col("aqi") > above))
    # consecutive days share the date that lies as many days back as the day's number in the county
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(*county).orderBy("day")))
    return days.withColumn("run", run).groupBy(*county, "run").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("*").alias("n_days"), F.max("aqi").cast("int").alias("peak_aqi")
    ).drop("run")
