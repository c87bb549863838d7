"""Later jobs of a session follow the feeds, and nothing caps what they may hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geopanel.operators.clean import discover_categories
from geopanel.operators.profile import histogram, scatter_density
from geopanel.operators.sampling import stratum_quotas
from geopanel.plans import feeds
from geopanel.plans.context import FEEDS, study
from geopanel.plans.panel import release_summary
from geopanel.sources.files import load_or_build, scan_csv
from geopanel.sources.tables import read_table, table_path


def test_new_rows_reach_later_jobs(spark, data_dir, tmp_path):
    source, root = f"{data_dir}/sf0.001", str(tmp_path)
    for name in FEEDS:
        rows = read_table(spark, source, name)
        rows = rows.where("county_name < 'H'") if name == "air_daily" else rows
        rows.write.parquet(table_path(root, name))
    before = feeds.county_air_trend(spark, root).count()
    assert study(spark, root) is study(spark, root)
    read_table(spark, source, "air_daily").where("county_name >= 'H'").write.mode("append").parquet(table_path(root, "air_daily"))
    assert feeds.county_air_trend(spark, root).count() == feeds.county_air_trend(spark, source).count() > before


def test_any_number_of_categories(spark):
    values, counts, _ = discover_categories(spark.range(20_000).select(F.col("id").cast("string").alias("k")), "k")
    assert len(values) == len(counts) == 20_000


def test_release_aggregation_is_narrow_enough_for_generated_code(spark, data_dir):
    summary = release_summary(read_table(spark, f"{data_dir}/sf0.001", "release_reports"))
    assert len(summary.columns) < int(spark.conf.get("spark.sql.codegen.maxFields"))


def test_interrupted_save_is_passed_over(spark, tmp_path):
    path = tmp_path / "panel"
    (path / "version-1" / "_temporary").mkdir(parents=True)
    assert load_or_build(spark, str(path), lambda: spark.range(3), save=True).count() == 3
    assert load_or_build(spark, str(path), lambda: spark.range(5), save=True).count() == 3


def test_empty_panel_has_empty_profiles(spark):
    empty = spark.createDataFrame([], "x double, y double")
    assert histogram(spark, empty, ["x", "y"]).count() == 0
    assert scatter_density(empty, ["x"], "y").count() == 0


@pytest.mark.parametrize(("share", "held"), [(0.07, 7), (0.2, 20), (0.29, 29)])
def test_test_share_is_exact(spark, share, held):
    quotas = stratum_quotas(spark.range(100).select((F.col("id") % 4).alias("cell")), ["cell"], share)
    assert quotas.agg(F.sum("n_test")).first()[0] == held


def test_quoted_line_breaks_stay_in_their_row(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('name,n\n"two\nlines",1\nplain,2\n')
    assert {r.name for r in scan_csv(spark, str(tmp_path / "rows.csv")).collect()} == {"two\nlines", "plain"}
