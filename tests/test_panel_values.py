"""The merged panel, all 125 columns, against an independent DuckDB build of the same rules."""

from __future__ import annotations

import os

import pytest

from geopanel.plans import feeds
from geopanel.plans.panel import RELEASE_MEASURES, release_table_column
from geopanel.plans.reference_sql import (
    AIR_COUNTY, INCIDENCE_ROWS, LIFE_COUNTY, LIFE_GRID, METRO_LOOKUP, OVERRIDES, RESOLVER,
)

from compare import assert_same_rows, duck


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _ident(s: str) -> str:
    return '"' + s.replace('"', '""') + '"'


def panel_sql(root: str) -> str:
    def values(sql):
        return [r[0] for r in duck(root, sql).itertuples(index=False)]

    pollutants = sorted(values("SELECT DISTINCT defining_parameter FROM air_daily WHERE defining_parameter IS NOT NULL"))
    sectors = sorted(values("SELECT DISTINCT industry_sector FROM release_reports WHERE industry_sector IS NOT NULL"))
    sites = sorted(values("SELECT DISTINCT leading_cancer_sites FROM cancer_incidence WHERE leading_cancer_sites IS NOT NULL"))
    air_shares = ", ".join(
        f"avg(CASE WHEN defining_parameter = {_q(p)} THEN 1.0 ELSE 0.0 END) AS {_ident('defining_' + p)}" for p in pollutants
    )
    air_sums = ", ".join(f"sum({_ident('defining_' + p)}) AS {_ident('defining_' + p)}" for p in pollutants)
    rel_sums = ", ".join(f"sum({release_table_column(m)}) AS {_ident(m)}" for m in RELEASE_MEASURES)
    rel_counts = ", ".join(
        f"CAST(count(*) FILTER (WHERE industry_sector = {_q(s)}) AS DOUBLE) AS {_ident('sector_' + s)}" for s in sectors
    )
    inc_sums = ", ".join(
        f"sum(CASE WHEN c.leading_cancer_sites = {_q(s)} THEN c.count ELSE 0 END) AS {_ident('cancer_' + s)}" for s in sites
    )
    return f"""
WITH {RESOLVER}, {OVERRIDES}, {METRO_LOOKUP}, {LIFE_COUNTY}, {LIFE_GRID},
air_means AS (
  SELECT TRY_CAST(split_part(date, '-', 1) AS INTEGER) AS year, state_name, county_name, avg(aqi) AS aqi, {air_shares}
  FROM air_daily GROUP BY ALL
),
air AS (
  SELECT a.year, CAST(round_even(r.lat, 0) AS INTEGER) AS lat, CAST(round_even(r.lon, 0) AS INTEGER) AS lon,
         sum(a.aqi) AS aqi, {air_sums}
  FROM air_means a JOIN resolver r ON r.query = a.state_name || ', ' || a.county_name
  WHERE a.year IS NOT NULL GROUP BY ALL
),
rel AS (
  SELECT year, CAST(trunc(latitude) AS INTEGER) AS lat, CAST(trunc(longitude) AS INTEGER) AS lon, {rel_sums}, {rel_counts}
  FROM release_reports GROUP BY ALL
),
inc AS (
  SELECT c.year, CAST(round_even(r.lat, 0) AS INTEGER) AS lat, CAST(round_even(r.lon, 0) AS INTEGER) AS lon,
         sum(c.population) AS population, sum(c.age_adjusted_rate) AS "age-adjusted_rate", {inc_sums}
  FROM cancer_incidence c JOIN metro_lookup m ON c.msa = m.msa JOIN resolver r ON r.query = m.lookup_key
  WHERE c.year IS NOT NULL AND c.population IS NOT NULL AND c.age_adjusted_rate IS NOT NULL AND c.count IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM air JOIN rel USING (year, lat, lon) JOIN inc USING (year, lat, lon) JOIN life_grid USING (lat, lon)
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_merged_panel_values(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    expected = duck(root, panel_sql(root))
    panel = feeds.merged_panel(spark, root)
    assert len(panel.columns) == len(expected.columns)
    assert_same_rows(panel, expected)


def test_panel_plans_have_no_python_udf(spark, data_dir):
    from geopanel.plans import panel as P
    from geopanel.plans.context import study

    run = study(spark, os.path.join(data_dir, "sf0.01"))
    grids = [run.air_grid(), run.release_grid(), run.incidence_grid(), run.life_grid()]
    plans = [g._jdf.queryExecution().executedPlan().toString() for g in grids]
    plans.append(P.merged_panel(*grids)._jdf.queryExecution().executedPlan().toString())
    for plan in plans:
        assert not any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"))
