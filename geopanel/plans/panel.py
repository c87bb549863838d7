"""The four feed grids and the merged ``(year, lat, lon)`` panel.

Every feed is reduced to its join key before any join (county means before the place lookup, cell
sums before the panel join), so the joins only see grid-sized inputs: a one-degree grid has at most
180 x 360 cells per year whatever the volume of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.functions.scalar import (
    extract_year,
    nan_to_null,
    normalize_metro,
    place_key,
    round_to_grid,
    split_range,
    truncate_to_int,
)
from geopanel.operators.clean import discover_categories, drop_null_rows
from geopanel.operators.geo import apply_overrides, geocode_lookup, override_map, resolver
from geopanel.sources.tables import read_table

KEYS = ["year", "lat", "lon"]
CELL = ["lat", "lon"]

# The 58 release measures under their panel names, in panel order. The feed table spells each
# name with '_' where the panel has '-'.
RELEASE_MEASURES = [
    "fugitive_air", "stack_air", "water", "underground", "underground_cl_i", "underground_c_ii-v",
    "landfills", "rcra_c_landfill", "other_landfills", "land_treatment", "surface_impndmnt",
    "rcra_surface_im", "other_surface_i", "on-site_release_total", "trns_rlse", "trns_trt",
    "total_transfers", "m10", "m41", "m62", "m40_metal", "m61_metal", "m71", "m81", "m82", "m72",
    "m63", "m66", "m67", "m64", "m65", "m73", "m79", "m90", "m94", "m99", "off-site_release_total",
    "m20", "m24", "m26", "m28", "m93", "off-site_recycled_total", "m56", "m92", "m40_non-metal",
    "m50", "m54", "m61_non-metal", "m69", "m95", "off-site_treated_total", "total_transfer",
    "total_releases", "releases", "on-site_contained", "off-site_contain", "production_waste",
]
LIFE_COLUMNS = ["life_expectancy_avg", "life_expectancy_max", "life_expectancy_min"]
AIR_REQUIRED = ["state_name", "county_name", "date", "aqi", "defining_parameter"]
RELEASE_REQUIRED = ["year", "latitude", "longitude", "industry_sector"]


def release_table_column(panel_name: str) -> str:
    return panel_name.replace("-", "_")


@dataclass
class FeedTables:
    """The raw feed tables of one study, read lazily from a root folder."""

    air: DataFrame
    releases: DataFrame
    incidence: DataFrame
    life: DataFrame
    places: DataFrame
    geocoder: DataFrame
    overrides: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "FeedTables":
        def t(name: str) -> DataFrame:
            return read_table(spark, root, name)

        return cls(
            air=t("air_daily"),
            releases=t("release_reports"),
            incidence=t("cancer_incidence"),
            life=t("life_tracts"),
            places=t("places"),
            geocoder=t("geocoder_results"),
            overrides=t("metro_overrides"),
        )

    def lookup(self) -> DataFrame:
        """Refreshed gazetteer: cached coordinates, else the geocoder's hit."""
        return resolver(self.places, self.geocoder)

    def override_map(self) -> DataFrame:
        return override_map(self.overrides)


def _require(nulls: dict[str, int], feed: str) -> None:
    lost = [n for n, k in nulls.items() if k > 0]
    if lost:
        raise ValueError(f"{feed}: columns {lost} hold nulls, so the loader would drop them")


def _snap(df: DataFrame, mode: str) -> DataFrame:
    """Coordinates to integer cells: 'round' (half to even) or 'trunc' (toward zero)."""
    if mode == "round":
        lat, lon = round_to_grid(F.col("lat")), round_to_grid(F.col("lon"))
    elif mode == "trunc":
        lat, lon = F.col("lat"), F.col("lon")
    else:
        raise ValueError(f"unknown snap mode {mode!r}")
    return df.withColumns({"lat": truncate_to_int(lat), "lon": truncate_to_int(lon)})


def _cell_agg(df: DataFrame, keys: Sequence[str], cols: Sequence[str], how: str) -> DataFrame:
    """Combine the places of a cell: 'sum' (the study's rule) or 'mean'."""
    fn = F.sum if how == "sum" else F.avg
    return df.groupBy(*keys).agg(*[fn(c(n)).cast("double").alias(n) for n in cols])


# ---------------------------------------------------------------- air quality
#
# The raw air feed is read once into a summary keyed by (year, state_name, county_name,
# defining_parameter) holding row counts, index sums and null counts. Pollutant discovery, the
# null-column check and the county means all run on that summary, which is as small as the number
# of counties x years x pollutants however many daily rows the feed holds.


def air_summary(air: DataFrame) -> DataFrame:
    """Per (year, state_name, county_name, defining_parameter): rows, index sum and null counts."""
    return air.groupBy(
        extract_year(F.col("date")).alias("year"), "state_name", "county_name", "defining_parameter"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("aqi").alias("n_aqi"),
        F.sum(F.col("aqi").cast("double")).alias("aqi_sum"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
    )


def air_schema(summary: DataFrame) -> list[str]:
    """Pollutants that become ``defining_*`` columns; checks the loader's columns hold no null."""
    row = summary.agg(
        F.sort_array(F.collect_set("defining_parameter")).alias("values"),
        F.sum(F.when(F.col("state_name").isNull(), F.col("n")).otherwise(0)).alias("state_name"),
        F.sum(F.when(F.col("county_name").isNull(), F.col("n")).otherwise(0)).alias("county_name"),
        F.sum("null_date").alias("date"),
        F.sum(F.col("n") - F.col("n_aqi")).alias("aqi"),
        F.sum(F.when(F.col("defining_parameter").isNull(), F.col("n")).otherwise(0)).alias("defining_parameter"),
    ).first()
    _require({n: int(row[n] or 0) for n in AIR_REQUIRED}, "air_daily")
    return list(row["values"])


def air_categories(air: DataFrame) -> list[str]:
    return air_schema(air_summary(air))


def air_county_means(summary: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    """Per (year, state_name, county_name): mean daily index and each pollutant's share of days.

    Repeated rows and late revisions count as rows, like every other row of the feed.
    """
    complete = summary.where(
        F.col("year").isNotNull() & F.col("state_name").isNotNull() & F.col("county_name").isNotNull()
    )
    days = F.sum("n_aqi")
    return complete.groupBy("year", "state_name", "county_name").agg(
        (F.sum("aqi_sum") / days).alias("aqi"),
        *[(F.sum(F.when(F.col("defining_parameter") == F.lit(v), F.col("n_aqi")).otherwise(0)) / days)
          .cast("double").alias(f"defining_{v}") for v in pollutants],
    ).where(F.col("aqi").isNotNull())


def air_quality_panel(
    air: DataFrame, lookup: DataFrame, pollutants: Sequence[str] | None = None, cell_agg: str = "sum",
    summary: DataFrame | None = None,
) -> DataFrame:
    """Daily county index -> per cell-year: summed county means of the index and pollutant shares.

    Counties resolve through ``lookup`` by ``"<state_name>, <county_name>"`` exactly as spelled;
    unresolved counties drop. Coordinates round half to even. Pass a materialised ``summary``
    (:func:`air_summary`) to share one scan of the feed between discovery and the grid.
    """
    summary = summary if summary is not None else air_summary(air)
    pollutants = list(pollutants) if pollutants is not None else air_schema(summary)
    means = air_county_means(summary, pollutants)
    located = geocode_lookup(
        means.withColumn("__key", place_key(F.col("state_name"), F.col("county_name"))), "__key", lookup,
    )
    cells = _snap(located.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), "round")
    cols = ["aqi"] + [f"defining_{v}" for v in pollutants]
    return _cell_agg(cells, KEYS, cols, cell_agg)


# ---------------------------------------------------------------- releases
#
# Likewise the release feed is read once into a summary per (year, cell, sector) with measure sums
# and null counts; the sector list, the null-column check and the grid come from that summary.


def present_measures(releases: DataFrame) -> list[str]:
    """Panel names of the release measures the table has; an absent measure counts as dropped."""
    return [m for m in RELEASE_MEASURES if release_table_column(m) in releases.columns]


def _null_mask(measures: Sequence[str]) -> Column:
    """One number whose bit i says that some row lacks measure i; keeps the aggregation narrow enough for generated code."""
    bits = F.lit(0).cast("long")
    for i, m in enumerate(measures):
        bits = bits.bitwiseOR(F.when(c(m).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return F.bit_or(bits).alias("null_mask")


def release_summary(releases: DataFrame, snap: str = "trunc") -> DataFrame:
    """Per (year, lat, lon, industry_sector) after snapping: rows, measure sums and a mask of measures with nulls."""
    measures = present_measures(releases)
    rows = releases.select(
        F.col("year").cast("int").alias("year"),
        nan_to_null(F.col("latitude").cast("double")).alias("lat"),
        nan_to_null(F.col("longitude").cast("double")).alias("lon"),
        "industry_sector",
        *[nan_to_null(F.col(release_table_column(m)).cast("double")).alias(m) for m in measures],
    )
    return _snap(rows, snap).groupBy("year", "lat", "lon", "industry_sector").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c(m)).alias(m) for m in measures],
        _null_mask(measures),
    )


def release_cells(releases: DataFrame) -> DataFrame:
    """The cell-years that hold a report: the keys of the release grid."""
    summary = release_summary(releases)  # its sums are not used here, so their columns are not read
    return summary.select(*KEYS).where(F.col("year").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()


def release_schema(summary: DataFrame) -> tuple[list[str], list[str]]:
    """Industry sectors, and the panel names of measures the loader keeps (those with no null)."""
    key_nulls = {
        "year": F.col("year").isNull(), "latitude": F.col("lat").isNull(),
        "longitude": F.col("lon").isNull(), "industry_sector": F.col("industry_sector").isNull(),
    }
    row = summary.agg(
        F.sort_array(F.collect_set("industry_sector")).alias("values"),
        *[F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(k) for k, cond in key_nulls.items()],
        F.bit_or("null_mask").alias("null_mask"),
    ).first()
    _require({k: int(row[k] or 0) for k in RELEASE_REQUIRED}, "release_reports")
    present = [m for m in RELEASE_MEASURES if m in summary.columns]
    kept = [m for i, m in enumerate(present) if not (row["null_mask"] or 0) >> i & 1]
    return list(row["values"]), kept


def release_categories(releases: DataFrame) -> tuple[list[str], list[str]]:
    return release_schema(release_summary(releases))


def release_panel(
    releases: DataFrame,
    sectors: Sequence[str] | None = None,
    measures: Sequence[str] | None = None,
    snap: str = "trunc",
    summary: DataFrame | None = None,
) -> DataFrame:
    """Facility reports -> per cell-year: summed release measures and report counts per sector.

    Coordinates are truncated toward zero (``snap='round'`` rounds half to even instead). A
    measure holding any null is left out, as the study's loader drops such columns; a report
    without a sector still adds its amounts. Pass a materialised ``summary``
    (:func:`release_summary`) to share one scan of the feed between discovery and the grid.
    """
    summary = summary if summary is not None else release_summary(releases, snap)
    if sectors is None or measures is None:
        found_sectors, found_measures = release_schema(summary)
        sectors = found_sectors if sectors is None else sectors
        measures = found_measures if measures is None else measures
    located = summary.where(F.col("year").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy(*KEYS).agg(
        *[F.sum(c(m)).alias(m) for m in measures],
        *[F.sum(F.when(F.col("industry_sector") == F.lit(v), F.col("n")).otherwise(0)).cast("double")
          .alias(f"sector_{v}") for v in sectors],
    )


# ---------------------------------------------------------------- incidence


def incidence_sites(incidence: DataFrame) -> list[str]:
    values, _, _ = discover_categories(incidence, "leading_cancer_sites")
    return values


def metro_keys(incidence: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per distinct non-null ``msa``: its normalised ``metro_key`` and corrected ``lookup_key``."""
    metros = incidence.select("msa").where(F.col("msa").isNotNull()).distinct()
    keyed = metros.withColumn("metro_key", normalize_metro(F.col("msa")))
    return apply_overrides(keyed, "metro_key", overrides, "lookup_key")


def incidence_rows(
    incidence: DataFrame, overrides: DataFrame, sites: Sequence[str]
) -> DataFrame:
    """Complete incidence rows with their lookup key and count-weighted site columns.

    Suppressed counts, footer rows and unparseable metro names drop here.
    """
    weighted = incidence.select(
        F.col("year").cast("int").alias("year"),
        "msa",
        F.col("population").cast("double").alias("population"),
        nan_to_null(F.col("age_adjusted_rate").cast("double")).alias("age-adjusted_rate"),
        *[
            (F.col("leading_cancer_sites").eqNullSafe(F.lit(s)).cast("double") * F.col("count").cast("double"))
            .alias(f"cancer_{s}")
            for s in sites
        ],
    )
    # The metro key is a column expression of the row, so only the small corrections map is joined.
    keyed = weighted.withColumn("metro_key", normalize_metro(F.col("msa")))
    rows = apply_overrides(keyed, "metro_key", overrides, "lookup_key").drop("metro_key")
    cols = ["year", "lookup_key", "population", "age-adjusted_rate"] + [f"cancer_{s}" for s in sites]
    return drop_null_rows(rows, cols)


def incidence_panel(
    incidence: DataFrame,
    overrides: DataFrame,
    lookup: DataFrame,
    sites: Sequence[str] | None = None,
    cell_agg: str = "sum",
) -> DataFrame:
    """Metro x site x year -> per cell-year: population, age-adjusted rate and cases per site.

    Every metro-site row adds its population and rate to its cell, as the study does.
    """
    sites = list(sites) if sites is not None else incidence_sites(incidence)
    rows = incidence_rows(incidence, overrides, sites)
    cols = ["population", "age-adjusted_rate"] + [f"cancer_{s}" for s in sites]
    if cell_agg == "sum":  # a metro's rows are added up before they are joined
        rows = _cell_agg(rows, ["year", "lookup_key"], cols, cell_agg)
    located = geocode_lookup(rows, "lookup_key", lookup, how="inner")
    cells = _snap(located.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), "round")
    return _cell_agg(cells, KEYS, cols, cell_agg)


# ---------------------------------------------------------------- life expectancy


def life_county_means(life: DataFrame) -> DataFrame:
    """Per (state, county): mean tract life expectancy and mean band limits, plus tract count.

    Rows need state, county, expectancy and band; repeated rows count.
    """
    kept = drop_null_rows(
        life.select("state", "county", nan_to_null(F.col("life_expectancy").cast("double")).alias("le"),
                    "life_expectancy_range"),
    )
    lo, hi = split_range(F.col("life_expectancy_range"))
    return kept.groupBy("state", "county").agg(
        F.avg("le").alias("life_expectancy_avg"),
        F.avg(hi).alias("life_expectancy_max"),
        F.avg(lo).alias("life_expectancy_min"),
        F.count(F.lit(1)).alias("n_tracts"),
    )


def life_expectancy_grid(
    life: DataFrame, lookup: DataFrame, cell_agg: str = "sum"
) -> DataFrame:
    """Census tracts -> per cell: summed county means of expectancy and of the band limits."""
    means = life_county_means(life).withColumn("__key", place_key(F.col("state"), F.col("county")))
    located = geocode_lookup(means, "__key", lookup, how="inner")
    cells = _snap(located.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), "round")
    return _cell_agg(cells, CELL, LIFE_COLUMNS, cell_agg)


# ---------------------------------------------------------------- merged panel


def merged_panel(air: DataFrame, release: DataFrame, incidence: DataFrame, life: DataFrame) -> DataFrame:
    """Cell-years present in the air, release and incidence grids whose cell has life expectancy.

    Columns: year, lat, lon, then the air, release, incidence and life blocks in that order, every
    measure as double. Each grid is unique on its key, so the join adds no duplicates.
    """
    measures = [n for n in air.columns if n not in KEYS]
    measures += [n for n in release.columns if n not in KEYS]
    measures += [n for n in incidence.columns if n not in KEYS]
    measures += [n for n in life.columns if n not in CELL]
    joined = (
        air.join(release, KEYS, "inner")
        .join(incidence, KEYS, "inner")
        .join(life, CELL, "left")
    )
    complete = drop_null_rows(joined, KEYS + measures)
    return complete.select(
        *[F.col(k).cast("int").alias(k) for k in KEYS], *[c(m).cast("double").alias(m) for m in measures]
    )
