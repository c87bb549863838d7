"""Each job with reference SQL returns the same rows as the SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from geopanel.plans import exposure, feeds, modelling, places, profiles, releases
from geopanel.plans.reference_sql import reference_sql
from geopanel.streaming import air

from compare import assert_same_rows, duck

JOBS = {
    "current_air_index": air.current_air_index,
    "top_emitters": releases.top_emitters,
    "carcinogen_rate_links": releases.carcinogen_rate_links,
    "feed_losses": feeds.feed_losses,
    "unhealthy_air_episodes": exposure.unhealthy_air_episodes,
    "misplaced_reports": releases.misplaced_reports,
    "metro_exposure": exposure.metro_exposure,
    "gazetteer_table": places.gazetteer_table,
    "override_map": places.override_map,
    "metro_resolution": places.metro_resolution,
    "uncached_places": places.uncached_places,
    "unresolved_places": places.unresolved_places,
    "refresh_gazetteer": places.refresh_gazetteer,
    "county_air_trend": feeds.county_air_trend,
    "air_quality_trend": feeds.air_quality_trend,
    "life_expectancy_by_county": feeds.life_expectancy_by_county,
    "life_expectancy_grid": feeds.life_expectancy_grid,
    "category_discovery": feeds.category_discovery,
    "release_snap_comparison": feeds.release_snap_comparison,
    "panel_coverage": feeds.panel_coverage,
    "split_quotas": modelling.split_quotas,
    "cell_means": profiles.cell_means,
    "cell_mean_histogram": profiles.cell_mean_histogram,
    "release_outcome_density": profiles.release_outcome_density,
    "feed_null_profile": feeds.feed_null_profile,
    "panel_shape": feeds.panel_shape,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    assert_same_rows(JOBS[name](spark, root), duck(root, reference_sql()[name]))
