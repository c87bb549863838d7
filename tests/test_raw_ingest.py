"""Raw feed files -> feed tables -> grids, on the hand-worked example.

All places, coordinates and figures below are made up for the test.
"""

from __future__ import annotations

import json

from geopanel.plans import feeds
from geopanel.plans.context import forget_runs
from geopanel.sources.raw import ingest_raw_feeds


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_raw_files_reach_the_same_grids(spark, tmp_path):
    raw = tmp_path / "raw"
    _write(raw / "tri" / "2010.csv",
           "1. YEAR,2. LATITUDE,3. LONGITUDE,4. INDUSTRY SECTOR,5. 5.1 - FUGITIVE AIR,6. 5.3 - WATER,"
           "7. PRODUCTION WSTE (8.1-8.7)\n"
           "2010,41.9,-82.9,Chemicals,10,1,100\n2010,41.2,-82.1,Paper,5,,50\n2010,41.1,-81.5,Chemicals,7,2,70\n"
           "2010,40.7,-112.3,Paper,1,0,10\n")
    _write(raw / "tri" / "2011.csv",
           "1. YEAR,2. LATITUDE,3. LONGITUDE,4. INDUSTRY SECTOR,5. 5.1 - FUGITIVE AIR,6. 5.3 - WATER,"
           "7. PRODUCTION WSTE (8.1-8.7)\n2011,41.9,-82.9,Chemicals,4,3,40\n")
    _write(raw / "aqi" / "daily.csv",
           "State Name,county Name,Date,AQI,Defining Parameter\nOhio,Summit,2010-01-01,40,Ozone\n"
           "Ohio,Summit,2010-01-02,60,PM2.5\nOhio,Medina,2010-01-01,30,Ozone\nOhio,Summit,2011-01-01,20,PM2.5\n"
           "Utah,Davis,2010-01-01,70,Ozone\nOhio,Nowhere,2010-01-01,99,CO\n")
    _write(raw / "health" / "incidence.txt",
           "Notes\tYear\tLeading Cancer Sites\tMSA\tCount\tPopulation\tAge-Adjusted Rate\n"
           "\t2010\tBreast\tAkron, OH\t100\t700000\t60.5\n\t2010\tLiver\tAkron, OH\t20\t700000\t7.5\n"
           "\t2011\tBreast\tAkron, OH\t110\t701000\t62.0\n\t2010\tBreast\tOgden-Clearfield, UT\t50\t600000\t55.0\n"
           "footer text\t\t\t\t\t\t\n")
    _write(raw / "health" / "life.csv",
           "State,County,Life Expectancy,Life Expectancy Range\nOhio,Summit,76.0,75.2-77.5\n"
           "Ohio,Summit,78.0,77.6-79.5\nOhio,Medina,80.0, 79.6 - 81.6\nOhio,Medina,,\n")
    _write(raw / "latlon.json", json.dumps({
        "Ohio, Summit": [41.1, -81.5], "Ohio, Medina": [41.2, -81.9], "Utah, Davis": [40.5, -112.1],
        "Akron, OH, OH": [41.08, -81.52], "Clearfield, UT": [40.4, -112.0]}))
    _write(raw / "manual_map.txt", "Ogden Clearfield,, UT |  Clearfield, UT\n")

    out = str(tmp_path / "tables")
    ingest_raw_feeds(spark, out, str(raw / "tri"), str(raw / "aqi"), str(raw / "health" / "incidence.txt"),
                     str(raw / "health" / "life.csv"), str(raw / "latlon.json"), str(raw / "manual_map.txt"))
    forget_runs()
    release = feeds.release_panel(spark, out)
    assert "water" not in release.columns
    got = sorted(tuple(r) for r in release.select("year", "lat", "lon", "fugitive_air", "production_waste",
                                                  "sector_Chemicals", "sector_Paper").collect())
    assert got == [(2010, 40, -112, 1.0, 10.0, 0.0, 1.0), (2010, 41, -82, 15.0, 150.0, 1.0, 1.0),
                   (2010, 41, -81, 7.0, 70.0, 1.0, 0.0), (2011, 41, -82, 4.0, 40.0, 1.0, 0.0)]
    inc = sorted(tuple(r) for r in feeds.incidence_panel(spark, out).select(
        "year", "lat", "lon", "population", "`age-adjusted_rate`", "cancer_Breast", "cancer_Liver").collect())
    assert inc == [(2010, 40, -112, 600000.0, 55.0, 50.0, 0.0), (2010, 41, -82, 1400000.0, 68.0, 100.0, 20.0),
                   (2011, 41, -82, 701000.0, 62.0, 110.0, 0.0)]
    panel = feeds.merged_panel(spark, out)
    assert sorted((r.year, r.lat, r.lon) for r in panel.select("year", "lat", "lon").collect()) == [
        (2010, 41, -82), (2011, 41, -82)]
    forget_runs()
