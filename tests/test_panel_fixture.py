"""The four grids and the merged panel on a small hand-worked example.

All places, coordinates and figures below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from geopanel.plans import feeds, places
from geopanel.plans.context import forget_runs
from geopanel.plans.panel import RELEASE_MEASURES, release_table_column

TS = dt.datetime(2017, 1, 1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    forget_runs()
    d = tmp_path_factory.mktemp("feeds")
    measures = [release_table_column(m) for m in RELEASE_MEASURES]
    reports = [
        (2010, 41.9, -82.9, "Chemicals", 10.0, 1.0, 100.0),
        (2010, 41.2, -82.1, "Paper", 5.0, None, 50.0),
        (2010, 41.1, -81.5, "Chemicals", 7.0, 2.0, 70.0),
        (2011, 41.9, -82.9, "Chemicals", 4.0, 3.0, 40.0),
        (2010, 40.7, -112.3, "Paper", 1.0, 0.0, 10.0),
    ]
    rel_rows = []
    for i, (year, lat, lon, sector, fug, water, waste) in enumerate(reports):
        values = {m: 0.0 for m in measures}
        values.update(fugitive_air=fug, water=water, production_waste=waste)
        rel_rows.append((i, year, "F", "N", "C", "CO", "ST", lat, lon, sector, "X", None, "NO", "Pounds",
                         *[values[m] for m in measures]))
    rel_schema = ("report_id long, year int, facility_id string, facility_name string, city string, county string, "
                  "state string, latitude double, longitude double, industry_sector string, chemical string, "
                  "cas_number string, carcinogen string, unit_of_measure string, "
                  + ", ".join(f"{m} double" for m in measures))
    spark.createDataFrame(rel_rows, rel_schema).write.parquet(str(d / "release_reports.parquet"))

    air = [
        ("Ohio", "Summit", "2010-01-01", 40, "Ozone"), ("Ohio", "Summit", "2010-01-02", 60, "PM2.5"),
        ("Ohio", "Medina", "2010-01-01", 30, "Ozone"), ("Ohio", "Summit", "2011-01-01", 20, "PM2.5"),
        ("Utah", "Davis", "2010-01-01", 70, "Ozone"), ("Ohio", "Nowhere", "2010-01-01", 99, "CO"),
    ]
    spark.createDataFrame(
        [(s, c, "01", "001", day, a, "Good", p, "01-001-0001", 1, TS) for s, c, day, a, p in air],
        "state_name string, county_name string, state_code string, county_code string, date string, aqi int, "
        "category string, defining_parameter string, defining_site string, sites_reporting int, received_at timestamp",
    ).write.parquet(str(d / "air_daily.parquet"))

    inc = [
        (None, 2010, "Breast", "Akron, OH", 100, 700000, 60.5),
        (None, 2010, "Liver", "Akron, OH", 20, 700000, 7.5),
        (None, 2011, "Breast", "Akron, OH", 110, 701000, 62.0),
        (None, 2010, "Breast", "Ogden-Clearfield, UT", 50, 600000, 55.0),
        ("footer text", None, None, None, None, None, None),
    ]
    spark.createDataFrame(
        [(n, y, y, s, "C", m, "0", k, p, r) for n, y, s, m, k, p, r in inc],
        "notes string, year int, year_code int, leading_cancer_sites string, leading_cancer_sites_code string, "
        "msa string, msa_code string, count long, population long, age_adjusted_rate double",
    ).write.parquet(str(d / "cancer_incidence.parquet"))

    life = [("Ohio", "Summit", 76.0, "75.2-77.5"), ("Ohio", "Summit", 78.0, "77.6-79.5"),
            ("Ohio", "Medina", 80.0, " 79.6 - 81.6"), ("Ohio", "Medina", None, None)]
    spark.createDataFrame(
        [(s, c, "0001.00", v, r, 1.0) for s, c, v, r in life],
        "state string, county string, census_tract_number string, life_expectancy double, "
        "life_expectancy_range string, life_expectancy_standard_error double",
    ).write.parquet(str(d / "life_tracts.parquet"))

    gaz = {"Ohio, Summit": [41.1, -81.5], "Ohio, Medina": [41.2, -81.9], "Utah, Davis": [40.5, -112.1],
           "Akron, OH, OH": [41.08, -81.52], "Clearfield, UT": [40.4, -112.0]}
    spark.createDataFrame(list(gaz.items()), "query string, coords array<double>").write.parquet(str(d / "places.parquet"))
    spark.createDataFrame([], "query string, lat double, lon double, looked_up_at timestamp").write.parquet(
        str(d / "geocoder_results.parquet"))
    spark.createDataFrame([(1, "Ogden Clearfield,, UT |  Clearfield, UT")], "line_no long, line string").write.parquet(
        str(d / "metro_overrides.parquet"))
    yield str(d)
    forget_runs()


def _rows(df, cols):
    return sorted(tuple(None if v is None else (round(v, 6) if isinstance(v, float) else v) for v in r)
                  for r in df.select(*[f"`{c}`" for c in cols]).collect())


def test_release_grid_truncates_and_drops_null_measure(spark, root):
    grid = feeds.release_panel(spark, root)
    assert "water" not in grid.columns
    cols = ["year", "lat", "lon", "fugitive_air", "production_waste", "sector_Chemicals", "sector_Paper"]
    assert _rows(grid, cols) == [
        (2010, 40, -112, 1.0, 10.0, 0.0, 1.0), (2010, 41, -82, 15.0, 150.0, 1.0, 1.0),
        (2010, 41, -81, 7.0, 70.0, 1.0, 0.0), (2011, 41, -82, 4.0, 40.0, 1.0, 0.0),
    ]


def test_air_grid_sums_county_means(spark, root):
    grid = feeds.air_quality_panel(spark, root)
    cols = ["year", "lat", "lon", "aqi", "defining_CO", "defining_Ozone", "defining_PM2.5"]
    assert grid.columns == cols
    assert _rows(grid, cols) == [
        (2010, 40, -112, 70.0, 0.0, 1.0, 0.0), (2010, 41, -82, 80.0, 0.0, 1.5, 0.5), (2011, 41, -82, 20.0, 0.0, 0.0, 1.0),
    ]


def test_incidence_grid_counts_population_per_site(spark, root):
    grid = feeds.incidence_panel(spark, root)
    cols = ["year", "lat", "lon", "population", "age-adjusted_rate", "cancer_Breast", "cancer_Liver"]
    assert grid.columns == cols
    assert _rows(grid, cols) == [
        (2010, 40, -112, 600000.0, 55.0, 50.0, 0.0), (2010, 41, -82, 1400000.0, 68.0, 100.0, 20.0),
        (2011, 41, -82, 701000.0, 62.0, 110.0, 0.0),
    ]


def test_life_grid_sums_county_means(spark, root):
    grid = feeds.life_expectancy_grid(spark, root)
    assert _rows(grid, grid.columns) == [(41, -82, 157.0, 160.1, 156.0)]


def test_merged_panel_rows_and_column_order(spark, root):
    panel = feeds.merged_panel(spark, root)
    assert panel.columns[:4] == ["year", "lat", "lon", "aqi"]
    assert panel.columns[-3:] == ["life_expectancy_avg", "life_expectancy_max", "life_expectancy_min"]
    assert _rows(panel, ["year", "lat", "lon"]) == [(2010, 41, -82), (2011, 41, -82)]
    row = panel.where("year = 2010").first().asDict()
    assert row["aqi"] == 80 and row["fugitive_air"] == 15 and row["cancer_Liver"] == 20
    assert row["life_expectancy_avg"] == pytest.approx(157)


def test_unresolved_places_lists_every_feed(spark, root):
    out = _rows(places.unresolved_places(spark, root), ["feed", "query"])
    assert ("air", "Ohio, Nowhere") in out
    assert all(q != "Clearfield, UT" for _, q in out)
