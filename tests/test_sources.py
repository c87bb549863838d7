"""Raw file readers and writers, by round trips through fresh folders."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from geopanel.operators.clean import (
    drop_columns, drop_null_columns, rename_columns, select_columns, snake_case_headers, strip_header_prefixes,
)
from geopanel.operators.geo import override_map
from geopanel.sources.files import (
    load_or_build, scan_csv, scan_csv_dir, scan_gazetteer, scan_overrides, scan_tsv, sink_csv, sink_gazetteer,
    sink_rejects,
)


def test_csv_folder_binds_columns_by_name(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n20,10\n")
    (tmp_path / "three.csv").write_text("a,c\n7,NA\n")
    (tmp_path / "notes.txt").write_text("ignored\n")
    df = scan_csv_dir(spark, str(tmp_path))
    rows = sorted((r.a, r.b, r.c) for r in df.collect())
    assert rows == [("1", "2", None), ("10", "20", None), ("7", None, None)]


def test_tsv_and_csv_missing_tokens(spark, tmp_path):
    (tmp_path / "inc.txt").write_text("Notes\tYear\tCount\n\t2010\t100\nfooter\t\t\n")
    rows = scan_tsv(spark, str(tmp_path / "inc.txt")).collect()
    assert [(r.Notes, r.Year, r.Count) for r in rows] == [(None, "2010", "100"), ("footer", None, None)]
    (tmp_path / "life.csv").write_text('State,County,Range\nOhio,"Summit, OH",N/A\n')
    assert scan_csv(spark, str(tmp_path / "life.csv")).first().asDict() == {"State": "Ohio", "County": "Summit, OH", "Range": None}


def test_gazetteer_json_and_table_round_trip(spark, tmp_path):
    # Place names and coordinates are made up for the test.
    src = tmp_path / "latlon.json"
    src.write_text(json.dumps({"Ohio, Summit": [41.1, -81.5], "Utah, Davis": [40.5, -112.1]}))
    gaz = scan_gazetteer(spark, str(src))
    assert sorted(map(tuple, gaz.collect())) == [("Ohio, Summit", 41.1, -81.5), ("Utah, Davis", 40.5, -112.1)]
    out = str(tmp_path / "refreshed")
    sink_gazetteer(gaz, out)
    assert sorted(map(tuple, scan_gazetteer(spark, out).collect())) == sorted(map(tuple, gaz.collect()))


def test_overrides_file(spark, tmp_path):
    path = tmp_path / "map.txt"
    path.write_text("Ogden Clearfield,, UT |  Clearfield, UT\nA | B\n\nA | C\n")
    lines = scan_overrides(spark, str(path))
    assert [r.line_no for r in lines.collect()] == [1, 2, 4]
    assert {r.raw: r.fixed for r in override_map(lines).collect()} == {"Ogden Clearfield,, UT": "Clearfield, UT", "A": "C"}


def test_csv_sink_and_rejects(spark, tmp_path):
    df = spark.createDataFrame([(2010, 41, -82, 1.5)], "year int, lat int, lon int, aqi double")
    sink_csv(df, str(tmp_path / "panel"))
    back = spark.read.option("header", True).csv(str(tmp_path / "panel")).first()
    assert back.asDict() == {"year": "2010", "lat": "41", "lon": "-82", "aqi": "1.5"}
    rejects = spark.createDataFrame([("Ohio, Nowhere",), ("X, Y",)], "query string")
    sink_rejects(rejects, str(tmp_path / "rejects"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "rejects")).collect()) == ["Ohio, Nowhere", "X, Y"]


def test_load_or_build_reads_saved_panel(spark, tmp_path):
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    path = str(tmp_path / "saved")
    assert load_or_build(spark, path, build, save=True).count() == 1
    assert load_or_build(spark, path, build).count() == 1
    assert len(calls) == 1


def test_header_cleaning_and_projection(spark):
    raw = ["1. YEAR", "5. 5.1 - FUGITIVE AIR", "PRODUCTION WSTE (8.1-8.7)", "4. INDUSTRY SECTOR"]
    names = strip_header_prefixes(raw)
    assert names == ["year", "fugitive air", "production wste (8.1-8.7)", "industry sector"]
    assert snake_case_headers(["on-site release total", "State Name"]) == ["on-site_release_total", "state_name"]
    df = spark.createDataFrame([(1, None, "x")], "a int, b int, c_cancer string")
    kept, dropped = drop_null_columns(df)
    assert kept.columns == ["a", "c_cancer"] and dropped == ["b"]
    assert drop_columns(df, ["a"], ["cancer"]).columns == ["b"]
    assert rename_columns(df, {"a": "z", "missing": "q"}).columns == ["z", "b", "c_cancer"]
    assert select_columns(df, ["c_cancer", "a"]).columns == ["c_cancer", "a"]
    try:
        select_columns(df, ["nope"])
        raise AssertionError("expected KeyError")
    except KeyError as e:
        assert "nope" in str(e)
    assert df.select(F.lit(1)).count() == 1


def test_panel_is_loaded_when_saved(spark, data_dir, tmp_path):
    import os

    from geopanel.plans import feeds
    from geopanel.plans.context import forget_runs

    root = os.path.join(data_dir, "sf0.001")
    path = str(tmp_path / "panel")
    built = feeds.load_or_build_panel(spark, root, path)
    forget_runs()
    loaded = feeds.load_or_build_panel(spark, root, path)
    assert loaded.columns == built.columns and loaded.count() == built.count()
    assert "parquet" in loaded._jdf.queryExecution().executedPlan().toString().lower()
