"""Reference SQL (DuckDB dialect) stating what several jobs return, over the same tables.

Each constant is a complete query over the feed tables registered as views under their names.
They restate the jobs' rules in plain SQL so that tests can compare both answers row by row.
Shared steps (the refreshed gazetteer, the parsed corrections, metro keys, county means) are
common table expressions reused across queries.
"""

from __future__ import annotations

from geopanel.plans.panel import RELEASE_MEASURES, release_table_column

RESOLVER = r"""
resolver AS (
  SELECT query, coords[1] AS lat, coords[2] AS lon FROM places
  UNION ALL
  SELECT g.query, g.lat, g.lon FROM geocoder_results g
  WHERE g.lat IS NOT NULL AND g.lon IS NOT NULL
    AND g.query NOT IN (SELECT query FROM places)
)"""

OVERRIDES = r"""
overrides AS (
  SELECT raw, arg_max(fixed, line_no) AS fixed FROM (
    SELECT line_no,
      regexp_replace(substr(line, 1, strpos(line, '|') - 1), '^\s+|\s+$', '', 'g') AS raw,
      regexp_replace(substr(line, strpos(line, '|') + 1), '^\s+|\s+$', '', 'g') AS fixed
    FROM metro_overrides WHERE strpos(line, '|') > 0)
  GROUP BY raw
)"""

METRO_LOOKUP = r"""
metros AS (
  SELECT msa, replace(msa, '-', ' ') AS s,
    regexp_extract(regexp_replace(split_part(replace(msa, '-', ' '), ',', 2), '^\s+', ''), '^(\S+)', 1) AS st
  FROM (SELECT DISTINCT msa FROM cancer_incidence WHERE msa IS NOT NULL)
),
metro_keys AS (
  SELECT msa,
    CASE WHEN strpos(s, ',') = 0 THEN s
         WHEN st = '' THEN NULL
         ELSE array_to_string(
                string_split_regex(regexp_replace(s, '^\s+|\s+$', '', 'g'), '\s+')[1:2], ' ')
              || ', ' || st
    END AS metro_key
  FROM metros
),
metro_lookup AS (
  SELECT k.msa, k.metro_key, coalesce(o.fixed, k.metro_key) AS lookup_key
  FROM metro_keys k LEFT JOIN overrides o ON o.raw = k.metro_key
)"""

INCIDENCE_ROWS = r"""
inc_rows AS (
  SELECT c.year, m.lookup_key
  FROM cancer_incidence c JOIN metro_lookup m ON c.msa = m.msa
  WHERE c.year IS NOT NULL AND m.lookup_key IS NOT NULL AND c.population IS NOT NULL
    AND c.age_adjusted_rate IS NOT NULL AND c.count IS NOT NULL
)"""

AIR_COUNTY = r"""
air_county AS (
  SELECT TRY_CAST(split_part(date, '-', 1) AS INTEGER) AS year, state_name, county_name,
         avg(aqi) AS aqi
  FROM air_daily GROUP BY ALL
)"""

AIR_GRID = r"""
air_grid AS (
  SELECT a.year, CAST(round_even(r.lat, 0) AS INTEGER) AS lat,
         CAST(round_even(r.lon, 0) AS INTEGER) AS lon, sum(a.aqi) AS aqi
  FROM air_county a JOIN resolver r ON r.query = a.state_name || ', ' || a.county_name
  WHERE a.year IS NOT NULL
  GROUP BY ALL
)"""

LIFE_COUNTY = r"""
life_rows AS (
  SELECT state, county, life_expectancy AS le,
    CAST(regexp_replace(split_part(life_expectancy_range, '-', 1), '^\s+|\s+$', '', 'g') AS DOUBLE) AS lo,
    CAST(regexp_replace(substr(life_expectancy_range, strpos(life_expectancy_range, '-') + 1),
         '^\s+|\s+$', '', 'g') AS DOUBLE) AS hi
  FROM life_tracts
  WHERE state IS NOT NULL AND county IS NOT NULL AND life_expectancy IS NOT NULL
    AND life_expectancy_range IS NOT NULL
),
life_county AS (
  SELECT state, county, avg(le) AS life_expectancy_avg, avg(hi) AS life_expectancy_max,
         avg(lo) AS life_expectancy_min, count(*) AS n_tracts
  FROM life_rows GROUP BY ALL
)"""

LIFE_GRID = r"""
life_grid AS (
  SELECT CAST(round_even(r.lat, 0) AS INTEGER) AS lat, CAST(round_even(r.lon, 0) AS INTEGER) AS lon,
         sum(l.life_expectancy_avg) AS life_expectancy_avg,
         sum(l.life_expectancy_max) AS life_expectancy_max,
         sum(l.life_expectancy_min) AS life_expectancy_min
  FROM life_county l JOIN resolver r ON r.query = l.state || ', ' || l.county
  GROUP BY ALL
)"""

GRID_KEYS = r"""
air_keys AS (SELECT DISTINCT year, lat, lon FROM air_grid),
rel_keys AS (
  SELECT DISTINCT year, CAST(trunc(latitude) AS INTEGER) AS lat, CAST(trunc(longitude) AS INTEGER) AS lon
  FROM release_reports WHERE year IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
inc_keys AS (
  SELECT DISTINCT i.year, CAST(round_even(r.lat, 0) AS INTEGER) AS lat,
         CAST(round_even(r.lon, 0) AS INTEGER) AS lon
  FROM inc_rows i JOIN resolver r ON r.query = i.lookup_key
),
life_cells AS (SELECT DISTINCT lat, lon FROM life_grid),
panel_keys AS (
  SELECT year, lat, lon FROM air_keys
  JOIN rel_keys USING (year, lat, lon) JOIN inc_keys USING (year, lat, lon) JOIN life_cells USING (lat, lon)
)"""

NEEDED_KEYS = r"""
needed AS (
  SELECT DISTINCT 'air' AS feed, state_name || ', ' || county_name AS query FROM air_daily
  WHERE state_name IS NOT NULL AND county_name IS NOT NULL
  UNION
  SELECT DISTINCT 'life', state || ', ' || county FROM life_county
  UNION
  SELECT DISTINCT 'incidence', lookup_key FROM inc_rows
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def _ema(value: str, by: str) -> str:
    frame = f"(PARTITION BY {by} ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    cols = []
    for i in (1, 2, 3):
        g = f"({1 + i}.0 / {i}.0)"
        cols.append(
            f"sum({value} * pow({g}, pos)) OVER {frame} / sum(pow({g}, pos)) OVER {frame} AS ema{i}_{value}"
        )
    return ", ".join(cols)


GAZETTEER_TABLE_SQL = "SELECT query, coords[1] AS lat, coords[2] AS lon FROM places"

OVERRIDE_MAP_SQL = _with(OVERRIDES) + "SELECT raw, fixed FROM overrides"

METRO_RESOLUTION_SQL = _with(RESOLVER, OVERRIDES, METRO_LOOKUP) + """
SELECT m.msa, m.metro_key, m.lookup_key, r.lat, r.lon
FROM metro_lookup m LEFT JOIN resolver r ON r.query = m.lookup_key"""

COUNTY_AIR_TREND_SQL = _with(AIR_COUNTY) + f"""
SELECT state_name, county_name, year, aqi, {_ema('aqi', 'state_name, county_name')}
FROM (SELECT *, row_number() OVER (PARTITION BY state_name, county_name ORDER BY year) - 1 AS pos
      FROM air_county)"""

AIR_QUALITY_TREND_SQL = _with(RESOLVER, AIR_COUNTY, AIR_GRID) + f"""
SELECT year, lat, lon, aqi, {_ema('aqi', 'lat, lon')}
FROM (SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY year) - 1 AS pos FROM air_grid)"""

LIFE_EXPECTANCY_BY_COUNTY_SQL = _with(LIFE_COUNTY) + """
SELECT state, county, life_expectancy_avg, life_expectancy_max, life_expectancy_min, n_tracts
FROM life_county"""

LIFE_EXPECTANCY_GRID_SQL = _with(RESOLVER, LIFE_COUNTY, LIFE_GRID) + "SELECT * FROM life_grid"

CATEGORY_DISCOVERY_SQL = """
SELECT 'release_reports' AS "table", 'industry_sector' AS "column", industry_sector AS value,
       count(*) AS n_rows
FROM release_reports WHERE industry_sector IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'air_daily', 'defining_parameter', defining_parameter, count(*)
FROM air_daily WHERE defining_parameter IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'cancer_incidence', 'leading_cancer_sites', leading_cancer_sites, count(*)
FROM cancer_incidence WHERE leading_cancer_sites IS NOT NULL GROUP BY ALL"""

RELEASE_SNAP_COMPARISON_SQL = """
SELECT year, count(*) AS n_reports,
  count(*) FILTER (WHERE trunc(latitude) <> round_even(latitude, 0)
                      OR trunc(longitude) <> round_even(longitude, 0)) AS n_moved,
  count(DISTINCT (CAST(trunc(latitude) AS INTEGER), CAST(trunc(longitude) AS INTEGER))) AS n_cells_trunc,
  count(DISTINCT (CAST(round_even(latitude, 0) AS INTEGER), CAST(round_even(longitude, 0) AS INTEGER)))
    AS n_cells_round
FROM release_reports GROUP BY year"""

UNCACHED_PLACES_SQL = _with(RESOLVER, OVERRIDES, METRO_LOOKUP, INCIDENCE_ROWS, LIFE_COUNTY, NEEDED_KEYS) + """
SELECT DISTINCT n.query,
  n.query IN (SELECT query FROM geocoder_results WHERE lat IS NOT NULL AND lon IS NOT NULL) AS in_geocoder
FROM needed n WHERE n.query NOT IN (SELECT query FROM places)"""

UNRESOLVED_PLACES_SQL = _with(RESOLVER, OVERRIDES, METRO_LOOKUP, INCIDENCE_ROWS, LIFE_COUNTY, NEEDED_KEYS) + """
SELECT feed, query FROM needed WHERE query NOT IN (SELECT query FROM resolver)"""

REFRESH_GAZETTEER_SQL = _with(RESOLVER, OVERRIDES, METRO_LOOKUP, INCIDENCE_ROWS, LIFE_COUNTY, NEEDED_KEYS) + """
SELECT query, coords[1] AS lat, coords[2] AS lon FROM places
UNION ALL
SELECT g.query, g.lat, g.lon FROM geocoder_results g
WHERE g.lat IS NOT NULL AND g.lon IS NOT NULL
  AND g.query IN (SELECT query FROM needed) AND g.query NOT IN (SELECT query FROM places)"""

_PANEL_BASE = _with(
    RESOLVER, OVERRIDES, METRO_LOOKUP, INCIDENCE_ROWS, AIR_COUNTY, AIR_GRID, LIFE_COUNTY, LIFE_GRID, GRID_KEYS
)

PANEL_COVERAGE_SQL = _PANEL_BASE + """
SELECT k.year, k.lat, k.lon,
  a.year IS NOT NULL AS in_air, r.year IS NOT NULL AS in_release, i.year IS NOT NULL AS in_incidence,
  l.lat IS NOT NULL AS has_life,
  a.year IS NOT NULL AND r.year IS NOT NULL AND i.year IS NOT NULL AND l.lat IS NOT NULL AS in_panel
FROM (SELECT * FROM air_keys UNION SELECT * FROM rel_keys UNION SELECT * FROM inc_keys) k
LEFT JOIN air_keys a USING (year, lat, lon)
LEFT JOIN rel_keys r USING (year, lat, lon)
LEFT JOIN inc_keys i USING (year, lat, lon)
LEFT JOIN life_cells l ON l.lat = k.lat AND l.lon = k.lon"""

SPLIT_QUOTAS_SQL = _PANEL_BASE + """,
counts AS (SELECT lat, lon, count(*) AS n_rows FROM panel_keys GROUP BY ALL),
sized AS (
  SELECT *, sum(n_rows) OVER () AS n_all,
         sum(n_rows) OVER () - CAST(ceil(0.2 * sum(n_rows) OVER ()) AS BIGINT) AS n_train_all
  FROM counts
),
based AS (
  SELECT *, (n_rows * n_train_all) // n_all AS base, (n_rows * n_train_all) % n_all AS rem FROM sized
),
ranked AS (
  SELECT *, n_train_all - sum(base) OVER () AS leftover,
         row_number() OVER (ORDER BY rem DESC, lat, lon) AS rk
  FROM based
)
SELECT lat, lon, n_rows, base + CAST(rk <= leftover AS BIGINT) AS n_train,
       n_rows - base - CAST(rk <= leftover AS BIGINT) AS n_test
FROM ranked"""

INCIDENCE_RATE = r"""
inc_rate AS (
  SELECT c.year, CAST(round_even(r.lat, 0) AS INTEGER) AS lat, CAST(round_even(r.lon, 0) AS INTEGER) AS lon,
         sum(c.age_adjusted_rate) AS rate
  FROM cancer_incidence c JOIN metro_lookup m ON c.msa = m.msa JOIN resolver r ON r.query = m.lookup_key
  WHERE c.year IS NOT NULL AND c.population IS NOT NULL AND c.age_adjusted_rate IS NOT NULL
    AND c.count IS NOT NULL
  GROUP BY ALL
)"""

PANEL_RATE_ROWS = r"""
panel_rows AS (
  SELECT k.year, k.lat, k.lon, a.aqi, i.rate,
    (SELECT CAST(count(*) AS DOUBLE) FROM release_reports r
     WHERE r.year = k.year AND CAST(trunc(r.latitude) AS INTEGER) = k.lat
       AND CAST(trunc(r.longitude) AS INTEGER) = k.lon
       AND r.industry_sector = 'Petroleum Bulk Terminals') AS petro
  FROM panel_keys k JOIN air_grid a USING (year, lat, lon) JOIN inc_rate i USING (year, lat, lon)
)"""

_PANEL_ROWS_BASE = _PANEL_BASE.rstrip("\n") + "," + INCIDENCE_RATE + "," + PANEL_RATE_ROWS + "\n"


def _bins(measure: str, value: str, source: str) -> str:
    """Equal-width 10-bin assignment of ``value`` with bounds over ``source``."""
    return f"""
SELECT {measure} AS measure, v,
  CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS blo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS bhi
FROM (SELECT {value} AS v, min({value}) OVER () AS lo, max({value}) OVER () AS hi FROM {source})"""


def _bin_of(v: str, lo: str, hi: str) -> str:
    return f"least(greatest(CAST(floor(({v} - {lo}) / (({hi} - {lo}) / 10)) AS INTEGER) + 1, 1), 10)"


CELL_MEANS_SQL = _PANEL_ROWS_BASE + """
SELECT lat, lon, avg(aqi) AS aqi_mean, avg(rate) AS rate_mean FROM panel_rows GROUP BY ALL"""

CELL_MEAN_HISTOGRAM_SQL = _PANEL_ROWS_BASE + f""",
cm AS (SELECT lat, lon, avg(aqi) AS aqi_mean, avg(rate) AS rate_mean FROM panel_rows GROUP BY ALL),
vals AS ({_bins("'aqi'", "aqi_mean", "cm")} UNION ALL {_bins("'age-adjusted_rate'", "rate_mean", "cm")}),
binned AS (SELECT measure, {_bin_of("v", "blo", "bhi")} AS bin FROM vals),
bounds AS (SELECT DISTINCT measure, blo, bhi FROM vals),
grid AS (
  SELECT b.measure, g.bin, b.blo + (g.bin - 1) * ((b.bhi - b.blo) / 10) AS lower,
         b.blo + g.bin * ((b.bhi - b.blo) / 10) AS upper
  FROM bounds b CROSS JOIN (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(10)) g
)
SELECT g.measure, g.bin, g.lower, g.upper, count(x.bin) AS n_cells
FROM grid g LEFT JOIN binned x ON x.measure = g.measure AND x.bin = g.bin
GROUP BY ALL"""

RELEASE_OUTCOME_DENSITY_SQL = _PANEL_ROWS_BASE + f""",
ys AS ({_bins("'y'", "rate", "panel_rows")}),
b AS (
  SELECT min(aqi) AS alo, max(aqi) AS ahi, min(petro) AS plo, max(petro) AS phi,
         min(rate) AS ylo, max(rate) AS yhi FROM panel_rows
),
bb AS (
  SELECT CASE WHEN alo = ahi THEN alo - 0.5 ELSE alo END AS alo, CASE WHEN alo = ahi THEN ahi + 0.5 ELSE ahi END AS ahi,
         CASE WHEN plo = phi THEN plo - 0.5 ELSE plo END AS plo, CASE WHEN plo = phi THEN phi + 0.5 ELSE phi END AS phi,
         CASE WHEN ylo = yhi THEN ylo - 0.5 ELSE ylo END AS ylo, CASE WHEN ylo = yhi THEN yhi + 0.5 ELSE yhi END AS yhi
  FROM b
)
SELECT 'aqi' AS x_column, {_bin_of("p.aqi", "bb.alo", "bb.ahi")} AS x_bin, {_bin_of("p.rate", "bb.ylo", "bb.yhi")} AS y_bin,
       count(*) AS n_rows, avg(p.rate) AS mean_y
FROM panel_rows p CROSS JOIN bb GROUP BY ALL
UNION ALL
SELECT 'sector_Petroleum Bulk Terminals', {_bin_of("p.petro", "bb.plo", "bb.phi")}, {_bin_of("p.rate", "bb.ylo", "bb.yhi")},
       count(*), avg(p.rate)
FROM panel_rows p CROSS JOIN bb GROUP BY ALL"""

# Columns of each feed whose nulls are profiled; the air and release loaders drop a column holding
# a null, the incidence and life loaders drop rows instead.
AIR_COLUMNS = (
    "state_name", "county_name", "state_code", "county_code", "date", "aqi", "category",
    "defining_parameter", "defining_site", "sites_reporting", "received_at",
)
RELEASE_NULL_COLUMNS = ("year", "latitude", "longitude", "industry_sector") + tuple(
    release_table_column(m) for m in RELEASE_MEASURES
)
INCIDENCE_COLUMNS = ("year", "leading_cancer_sites", "msa", "count", "population", "age_adjusted_rate")
LIFE_COLUMNS = ("state", "county", "life_expectancy", "life_expectancy_range")


def _null_profile(table: str, cols: tuple[str, ...], drops_columns: bool) -> str:
    counts = ", ".join(f"count(*) - count({c}) AS {c}" for c in cols)
    names = ", ".join(cols)
    flag = "n_null > 0" if drops_columns else "false"
    return (
        f"SELECT '{table}' AS \"table\", \"column\", n_rows, n_null, {flag} AS dropped FROM ("
        f"UNPIVOT (SELECT count(*) AS n_rows, {counts} FROM {table}) ON {names} "
        f"INTO NAME \"column\" VALUE n_null)"
    )


FEED_NULL_PROFILE_SQL = "\nUNION ALL\n".join([
    _null_profile("air_daily", AIR_COLUMNS, True),
    _null_profile("release_reports", RELEASE_NULL_COLUMNS, True),
    _null_profile("cancer_incidence", INCIDENCE_COLUMNS, False),
    _null_profile("life_tracts", LIFE_COLUMNS, False),
])

_KEPT_MEASURES = " + ".join(
    f"CAST(count(*) = count({m}) AS INTEGER)" for m in RELEASE_NULL_COLUMNS[4:]
)

PANEL_SHAPE_SQL = _PANEL_BASE + f""",
n AS (SELECT count(*) AS n_rows FROM panel_keys),
w AS (
  SELECT 3
    + 1 + (SELECT count(DISTINCT defining_parameter) FROM air_daily)
    + (SELECT {_KEPT_MEASURES} FROM release_reports)
    + (SELECT count(DISTINCT industry_sector) FROM release_reports)
    + 2 + (SELECT count(DISTINCT leading_cancer_sites) FROM cancer_incidence)
    + 3 AS n_cols
)
SELECT 'panel' AS "table", n_rows, CAST(n_cols AS INTEGER) AS n_cols FROM n, w
UNION ALL
SELECT 'ema_panel', n_rows, CAST(4 * (n_cols - 3) AS INTEGER) FROM n, w"""

CURRENT_AIR_INDEX_SQL = """
WITH readings AS (
  SELECT state_name, county_name, CAST(split_part(date, '-', 1) AS INTEGER) AS year, count(*) AS n,
         arg_max(aqi, (received_at, aqi)) AS aqi
  FROM air_daily GROUP BY state_name, county_name, date, defining_site
)
SELECT state_name, county_name, year, avg(aqi) AS aqi, count(*) AS n_readings,
       CAST(sum(n) - count(*) AS BIGINT) AS n_replaced
FROM readings GROUP BY ALL"""

TOP_EMITTERS_SQL = """
WITH sums AS (
  SELECT year, CAST(trunc(latitude) AS INTEGER) AS lat, CAST(trunc(longitude) AS INTEGER) AS lon, facility_id,
         round(sum(total_releases), 6) AS amount
  FROM release_reports GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, lat, lon ORDER BY amount DESC, facility_id) AS rank,
         sum(amount) OVER (PARTITION BY year, lat, lon) AS total
  FROM sums
)
SELECT year, lat, lon, CAST(rank AS INTEGER) AS rank, facility_id, amount AS total_releases,
       amount / nullif(total, 0) AS share
FROM ranked WHERE rank <= 5"""

# Every substance is paired with every panel row, so that rows without a report are there as zeros.
CARCINOGEN_RATE_LINKS_SQL = _PANEL_ROWS_BASE + """,
amounts AS (
  SELECT chemical, year, CAST(trunc(latitude) AS INTEGER) AS lat, CAST(trunc(longitude) AS INTEGER) AS lon,
         sum(CASE WHEN unit_of_measure = 'Grams' THEN total_releases / 453.59237 ELSE total_releases END) AS amount
  FROM release_reports WHERE carcinogen = 'YES' GROUP BY ALL
),
dense AS (
  SELECT s.chemical, a.amount IS NOT NULL AS present, coalesce(a.amount, 0) AS x, p.rate AS y
  FROM (SELECT DISTINCT chemical FROM amounts) s LEFT JOIN panel_rows p ON true
  LEFT JOIN amounts a ON a.chemical = s.chemical AND a.year = p.year AND a.lat = p.lat AND a.lon = p.lon
)
SELECT chemical, sum(x) AS pounds, count(*) FILTER (WHERE present) AS n_cell_years,
       CASE WHEN count(y) > 1 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM dense GROUP BY ALL"""

# Each raw row is followed on its own through every step.
FEED_LOSSES_SQL = _PANEL_BASE + """,
steps AS (
  SELECT 'air' AS feed, true AS complete, CAST(split_part(date, '-', 1) AS INTEGER) AS year,
         state_name || ', ' || county_name AS key, NULL AS lat, NULL AS lon FROM air_daily
  UNION ALL
  SELECT 'release', true, year, NULL, CAST(trunc(latitude) AS INTEGER), CAST(trunc(longitude) AS INTEGER) FROM release_reports
  UNION ALL
  SELECT 'incidence', c.year IS NOT NULL AND c.msa IS NOT NULL AND c.count IS NOT NULL AND c.population IS NOT NULL
         AND c.age_adjusted_rate IS NOT NULL, c.year, m.lookup_key, NULL, NULL
  FROM cancer_incidence c LEFT JOIN metro_lookup m ON c.msa = m.msa
  UNION ALL
  SELECT 'life', state IS NOT NULL AND county IS NOT NULL AND life_expectancy IS NOT NULL
         AND life_expectancy_range IS NOT NULL, NULL, state || ', ' || county, NULL, NULL FROM life_tracts
),
placed AS (
  SELECT s.feed, s.complete, s.year, coalesce(s.lat, CAST(round_even(r.lat, 0) AS INTEGER)) AS lat,
         coalesce(s.lon, CAST(round_even(r.lon, 0) AS INTEGER)) AS lon
  FROM steps s LEFT JOIN resolver r ON s.complete AND r.query = s.key
)
SELECT feed, count(*) AS n_rows, count(*) FILTER (WHERE complete) AS n_complete,
       count(*) FILTER (WHERE complete AND lat IS NOT NULL) AS n_placed,
       count(*) FILTER (WHERE complete AND CASE WHEN feed = 'life'
         THEN (lat, lon) IN (SELECT (lat, lon) FROM panel_keys)
         ELSE (year, lat, lon) IN (SELECT (year, lat, lon) FROM panel_keys) END) AS n_in_panel
FROM placed GROUP BY feed"""

UNHEALTHY_AIR_EPISODES_SQL = """
WITH readings AS (
  SELECT state_name, county_name, TRY_CAST(date AS DATE) AS day, arg_max(aqi, (received_at, aqi)) AS aqi
  FROM air_daily WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  GROUP BY state_name, county_name, date, defining_site
),
days AS (
  SELECT state_name, county_name, day, max(aqi) AS aqi FROM readings WHERE day IS NOT NULL GROUP BY ALL HAVING max(aqi) > 100
),
starts AS (
  SELECT *, lag(day) OVER w IS DISTINCT FROM CAST(day - INTERVAL 1 DAY AS DATE) AS begins
  FROM days WINDOW w AS (PARTITION BY state_name, county_name ORDER BY day)
),
runs AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY state_name, county_name ORDER BY day) AS run FROM starts
)
SELECT state_name, county_name, min(day) AS first_date, max(day) AS last_date, count(*) AS n_days, max(aqi) AS peak_aqi
FROM runs GROUP BY state_name, county_name, run"""

MISPLACED_REPORTS_SQL = """
WITH filed AS (
  SELECT report_id, facility_id,
         CASE WHEN latitude <> 0 OR longitude <> 0 THEN CAST(trunc(latitude) AS INTEGER) END AS filed_lat,
         CASE WHEN latitude <> 0 OR longitude <> 0 THEN CAST(trunc(longitude) AS INTEGER) END AS filed_lon
  FROM release_reports
),
known AS (SELECT facility_id, count(*) AS n_known FROM filed WHERE filed_lat IS NOT NULL GROUP BY facility_id),
counts AS (
  SELECT facility_id, filed_lat AS cell_lat, filed_lon AS cell_lon, count(*) AS n
  FROM filed WHERE filed_lat IS NOT NULL GROUP BY facility_id, filed_lat, filed_lon
)
SELECT f.*, u.cell_lat, u.cell_lon
FROM filed f LEFT JOIN (SELECT * FROM counts JOIN known USING (facility_id) WHERE 2 * n > n_known) u USING (facility_id)
WHERE u.cell_lat IS NULL OR (f.filed_lat, f.filed_lon) IS DISTINCT FROM (u.cell_lat, u.cell_lon)"""

METRO_EXPOSURE_SQL = _with(RESOLVER, OVERRIDES, METRO_LOOKUP) + """
, metro_years AS (
  SELECT c.msa, c.year, r.lat, r.lon, sum(c.age_adjusted_rate) AS rate
  FROM cancer_incidence c JOIN metro_lookup m ON m.msa = c.msa JOIN resolver r ON r.query = m.lookup_key
  WHERE c.year IS NOT NULL AND c.count IS NOT NULL AND c.population IS NOT NULL AND c.age_adjusted_rate IS NOT NULL
    AND r.lat IS NOT NULL AND r.lon IS NOT NULL
  GROUP BY ALL
)
SELECT m.msa, m.year, count(DISTINCT p.facility_id) AS n_facilities,
       coalesce(sum(p.total_releases), 0) AS total_releases, any_value(m.rate) AS age_adjusted_rate
FROM metro_years m LEFT JOIN release_reports p
  ON p.year = m.year AND (p.latitude <> 0 OR p.longitude <> 0)
 AND acos(least(1, greatest(-1, sin(radians(m.lat)) * sin(radians(p.latitude))
       + cos(radians(m.lat)) * cos(radians(p.latitude)) * cos(radians(p.longitude - m.lon))))) * 6371.0088 <= 100
GROUP BY m.msa, m.year"""

GAZETTEER_QUERIES = {
    "gazetteer_table": GAZETTEER_TABLE_SQL,
    "override_map": OVERRIDE_MAP_SQL,
    "metro_resolution": METRO_RESOLUTION_SQL,
    "uncached_places": UNCACHED_PLACES_SQL,
    "unresolved_places": UNRESOLVED_PLACES_SQL,
    "refresh_gazetteer": REFRESH_GAZETTEER_SQL,
}


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for the jobs whose result SQL can state."""
    return {
        **GAZETTEER_QUERIES,
        "current_air_index": CURRENT_AIR_INDEX_SQL,
        "top_emitters": TOP_EMITTERS_SQL,
        "carcinogen_rate_links": CARCINOGEN_RATE_LINKS_SQL,
        "feed_losses": FEED_LOSSES_SQL,
        "unhealthy_air_episodes": UNHEALTHY_AIR_EPISODES_SQL,
        "misplaced_reports": MISPLACED_REPORTS_SQL,
        "metro_exposure": METRO_EXPOSURE_SQL,
        "county_air_trend": COUNTY_AIR_TREND_SQL,
        "air_quality_trend": AIR_QUALITY_TREND_SQL,
        "life_expectancy_by_county": LIFE_EXPECTANCY_BY_COUNTY_SQL,
        "life_expectancy_grid": LIFE_EXPECTANCY_GRID_SQL,
        "category_discovery": CATEGORY_DISCOVERY_SQL,
        "release_snap_comparison": RELEASE_SNAP_COMPARISON_SQL,
        "panel_coverage": PANEL_COVERAGE_SQL,
        "split_quotas": SPLIT_QUOTAS_SQL,
        "cell_means": CELL_MEANS_SQL,
        "cell_mean_histogram": CELL_MEAN_HISTOGRAM_SQL,
        "release_outcome_density": RELEASE_OUTCOME_DENSITY_SQL,
        "feed_null_profile": FEED_NULL_PROFILE_SQL,
        "panel_shape": PANEL_SHAPE_SQL,
    }
