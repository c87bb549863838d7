"""Distances, runs of days and usual cells on small tables made up for the test."""

from __future__ import annotations

import datetime
import math
import random

from geopanel.plans import exposure, releases


def angle_km(a, b):
    """Distance from the angle between two position vectors."""
    def vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    p, q = vector(*a), vector(*b)
    return 2 * math.asin(min(1.0, math.dist(p, q) / 2)) * exposure.EARTH_RADIUS_KM


def test_near_pairs_equal_all_distances(spark):
    rng = random.Random(4)
    centres = [(i, 2010, lat, lon) for i, (lat, lon) in enumerate([(89.9, 10.0), (0.2, 179.9), (-45.0, -179.95), (51.0, 0.0), (0.0, 0.1)])]
    points = []
    for _, _, lat, lon in centres:
        points += [(len(points) + k, 2010 + k % 2, max(-90.0, min(90.0, lat + rng.uniform(-1.5, 1.5))), lon + rng.uniform(-1.5, 1.5)) for k in range(120)]
    points += [(1000 + k, 2010, rng.uniform(89, 90), rng.uniform(-180, 180)) for k in range(60)]
    points = [(i, y, lat, (lon + 180) % 360 - 180) for i, y, lat, lon in points]
    expected = {(c, p) for c, y, *a in centres for p, z, *b in points if y == z and angle_km(a, b) <= 100}
    found = exposure.near_pairs(
        spark.createDataFrame(centres, "c int, year int, lat double, lon double"),
        spark.createDataFrame(points, "p int, year int, latitude double, longitude double"), 100.0, ["year"],
    ).select("c", "p").collect()
    assert len(expected) > 100
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_episodes_end_at_gaps_and_follow_revisions(spark, tmp_path):
    def row(date, aqi, received=1, site="a"):
        return "S", "C", date, site, aqi, datetime.datetime(2017, 1, received)

    rows = [
        row("2012-12-30", 120), row("2012-12-31", 90), row("2012-12-31", 101, 2), row("2013-01-01", 130), row("2013-01-01", 40, 1, None),
        row("2013-01-02", 100), row("2013-01-03", 300), row("2013-01-03", 150, 3), row("2013-01-05", 110), row("2013-02-30", 400), row("unknown", 400),
    ]
    schema = "state_name string, county_name string, date string, defining_site string, aqi int, received_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/air_daily.parquet")
    found = exposure.unhealthy_air_episodes(spark, str(tmp_path)).orderBy("first_date").collect()
    assert [(str(r.first_date), str(r.last_date), r.n_days, r.peak_aqi) for r in found] == [
        ("2012-12-30", "2013-01-01", 3, 130), ("2013-01-03", "2013-01-03", 1, 150), ("2013-01-05", "2013-01-05", 1, 110),
    ]


def test_reports_move_to_the_usual_cell(spark, tmp_path):
    positions = {"one": [(40.5, -80.2), (40.1, -80.9), (40.9, -80.0), (40.5, 80.2), (0.0, 0.0)], "two": [(10.0, 10.0), (11.0, 10.0)], "none": [(0.0, 0.0)]}
    rows = [(f, lat, lon) for f, places in positions.items() for lat, lon in places]
    reports = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "report_id long, facility_id string, latitude double, longitude double")
    reports.write.parquet(f"{tmp_path}/release_reports.parquet")
    found = releases.misplaced_reports(spark, str(tmp_path), f"{tmp_path}/out").orderBy("report_id").collect()
    assert [tuple(r) for r in found] == [
        (3, "one", 40, 80, 40, -80), (4, "one", None, None, 40, -80),
        (5, "two", 10, 10, None, None), (6, "two", 11, 10, None, None), (7, "none", None, None, None, None),
    ]
    placed = spark.read.parquet(f"{tmp_path}/out/placement=placed")
    assert {(r.cell_lat, r.cell_lon) for r in placed.collect()} == {(40, -80)} and placed.count() == 5
    assert spark.read.parquet(f"{tmp_path}/out/placement=quarantine").count() == 3
