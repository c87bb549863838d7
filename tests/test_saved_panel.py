"""The saved panel is used while the feeds are unchanged, and only if it was saved completely."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geopanel.plans import feeds
from geopanel.plans.context import FEEDS, forget_runs, study
from geopanel.sources.tables import read_table, table_path


def listed(df):
    return {r.column: (r.n_rows, pytest.approx(r.total)) for r in df.collect()}


def test_panel_is_saved_once_and_follows_the_feeds(spark, data_dir, tmp_path):
    root, place = str(tmp_path / "feeds"), str(tmp_path / "saved")
    for name in FEEDS:
        read_table(spark, f"{data_dir}/sf0.01", name).write.parquet(table_path(root, name))
    first = listed(feeds.save_panel(spark, root, place))
    panel = feeds.merged_panel(spark, root).toPandas()
    assert first == {n: (len(panel), pytest.approx(panel[n].sum())) for n in panel.columns} and len(panel) > 0

    forget_runs()  # as in another application
    versions = sorted(p.name for p in (tmp_path / "saved").glob("*/version-*"))
    run = study(spark, root, place)
    run.air_grid = lambda: pytest.fail("the feeds were read although the panel is saved")
    assert listed(feeds.save_panel(spark, root, place)) == first
    assert sorted(p.name for p in (tmp_path / "saved").glob("*/version-*")) == versions

    metros = read_table(spark, root, "cancer_incidence").where("year is not null").limit(400)
    metros.withColumn("population", F.col("population") * 2).write.mode("append").parquet(table_path(root, "cancer_incidence"))
    changed = listed(feeds.save_panel(spark, root, place))
    assert changed == listed(feeds.save_panel(spark, root, str(tmp_path / "elsewhere"))) and changed != first


def test_save_that_was_cut_short_is_not_loaded(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    whole = listed(feeds.save_panel(spark, root, str(tmp_path)))
    (saved,) = tmp_path.glob("*/version-*")
    (saved / "_SUCCESS").unlink()
    next(saved.glob("*.parquet")).unlink()
    forget_runs()
    assert listed(feeds.save_panel(spark, root, str(tmp_path))) == whole
    assert len(list(tmp_path.glob("*/version-*"))) == 2


def test_cumulative_means_of_the_panel(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    panel = feeds.merged_panel(spark, root).toPandas().sort_values("year")
    got = feeds.sma_features(spark, root).toPandas()
    assert len(got) == len(panel) * (len(panel.columns) - 3)
    for column in ("aqi", "population", "life_expectancy_avg"):
        mine = got[got["column"] == column].sort_values(["lat", "lon", "year"]).reset_index(drop=True)
        for i in (1, 2, 3):
            means = panel.groupby(["lat", "lon"])[column].expanding(min_periods=i).mean().reset_index(drop=True)
            assert mine[f"sma{i}"].tolist() == pytest.approx(means.tolist(), nan_ok=True)
