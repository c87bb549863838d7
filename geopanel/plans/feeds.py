"""Jobs over the feeds and the panel: grids, trends, coverage, shape and column roles."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.functions.scalar import normalize_metro, place_key, round_to_grid, truncate_to_int
from geopanel.operators.clean import column_roles as roles_of
from geopanel.operators import geo
from geopanel.operators.window import moving_features, moving_names
from geopanel.plans import panel as P
from geopanel.plans.context import EMA_LAGS, study
from geopanel.session import new_path
from geopanel.sources.files import scan_gazetteer, sink_gazetteer, sink_rejects


def air_quality_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per cell-year: summed county means of the air index and of each pollutant's share of days."""
    return study(spark, root).air_grid()


def release_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per cell-year (truncated coordinates): summed release measures and reports per sector."""
    return study(spark, root).release_grid()


def incidence_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per cell-year: summed population, age-adjusted rate and cases per cancer site."""
    return study(spark, root).incidence_grid()


def life_expectancy_grid(spark: SparkSession, root: str, cache_path: str | None = None) -> DataFrame:
    """Per cell: summed county means of tract life expectancy and of its band limits.

    The place cache is first refreshed for the tract feed's county keys: the refreshed cache is
    written to a new folder (the old one stays), the keys still unresolved are kept as a rejects
    list beside it, and the counties are looked up in the refreshed cache.
    """
    run = study(spark, root)
    keys = P.life_county_means(run.tables.life).select(place_key(F.col("state"), F.col("county")).alias("query"))
    cache = scan_gazetteer(spark, cache_path) if cache_path else geo.places_table(run.tables.places)
    refreshed, rejects = geo.refresh_gazetteer(cache, keys.where(F.col("query").isNotNull()), run.tables.geocoder)
    out = new_path(spark, "gazetteer-life")
    sink_gazetteer(refreshed, out)
    sink_rejects(rejects, out + "_rejects")
    return P.life_expectancy_grid(run.tables.life, scan_gazetteer(spark, out))


def load_or_build_panel(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The merged panel as saved below ``path`` (default: the work folder) for the present files of the feeds; without
    such a save it is built and saved there."""
    return study(spark, root, path).panel()


def save_panel(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the merged panel unless that was done for the present feeds, and list what is saved.

    One row per saved ``column``: ``n_rows`` of the panel and the column's ``total``, 0 without rows. All values come
    from the saved copy, which is used only if its write was completed.
    """
    panel = load_or_build_panel(spark, root, path)
    totals = panel.agg(F.count(F.lit(1)).alias("n_rows"), *[F.sum(c(n).cast("double")).alias(f"t{i}") for i, n in enumerate(panel.columns)])
    listed = F.array(*[F.struct(F.lit(n).alias("column"), F.coalesce(f"t{i}", F.lit(0.0)).alias("total")) for i, n in enumerate(panel.columns)])
    return totals.select("n_rows", F.inline(listed)).select("column", "n_rows", "total")


def merged_panel(spark: SparkSession, root: str) -> DataFrame:
    """Cell-years covered by all four feeds: keys and 122 measures."""
    return load_or_build_panel(spark, root)


def ema_features(spark: SparkSession, root: str) -> DataFrame:
    """The merged panel plus ema1/ema2/ema3 of every measure over each cell's years."""
    return study(spark, root).ema_features()


def sma_features(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every measure of every panel row with its cumulative means ``sma1``, ``sma2`` and ``sma3`` in the cell.

    ``sma<i>`` is the mean of all values up to the row's year and null while there are fewer than ``i``. The wide panel,
    its columns followed by those prefixed ``sma1_``, ``sma2_`` and ``sma3_``, is written to ``path`` (default: a fresh
    folder under the work folder) and turned into rows from there.
    """
    run = study(spark, root)
    path = path or new_path(spark, "sma-features")
    moving_features(run.panel(), run.value_columns(), lags=EMA_LAGS, use_ema=False).write.mode("errorifexists").parquet(path)
    fields = [("value", ""), *[(f"sma{i}", f"sma{i}_") for i in EMA_LAGS]]
    rows = [F.struct(F.lit(n).alias("column"), *[c(prefix + n).alias(field) for field, prefix in fields]) for n in run.value_columns()]
    return spark.read.parquet(path).select(*P.KEYS, F.inline(F.array(*rows)))


def air_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each grid cell's yearly air index with its 1-, 2- and 3-year exponential trends.

    Every cell of the air grid counts, whether or not the other feeds cover it.
    """
    grid = study(spark, root).air_grid().select("year", "lat", "lon", "aqi")
    return moving_features(grid, ["aqi"], by=P.CELL, order="year", lags=EMA_LAGS)


def county_air_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean air index per county as spelled in the feed, with its exponential trends.

    No place lookup happens, so every spelling of a county is its own series. The means come
    from the feed's one-scan summary (index sums and counts per county, year and pollutant).
    """
    summary = study(spark, root).air_summary()
    yearly = summary.groupBy("state_name", "county_name", "year").agg(
        (F.sum("aqi_sum") / F.sum("n_aqi")).alias("aqi")
    )
    return moving_features(yearly, ["aqi"], by=["state_name", "county_name"], order="year", lags=EMA_LAGS)


def life_expectancy_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Mean tract life expectancy and band limits per county, before place lookup."""
    return P.life_county_means(study(spark, root).tables.life).select(
        "state", "county", "life_expectancy_avg", "life_expectancy_max", "life_expectancy_min", "n_tracts"
    )


# Columns whose nulls are profiled, per feed; the air and release loaders drop a column holding a
# null, the incidence and life loaders drop rows instead.
def _profiled_columns(run) -> list[tuple[str, DataFrame, list[str], bool]]:
    t = run.tables
    release_cols = P.RELEASE_REQUIRED + [P.release_table_column(m) for m in P.RELEASE_MEASURES]
    return [
        ("air_daily", t.air, list(t.air.columns), True),
        ("release_reports", t.releases, release_cols, True),
        ("cancer_incidence", t.incidence,
         ["year", "leading_cancer_sites", "msa", "count", "population", "age_adjusted_rate"], False),
        ("life_tracts", t.life, ["state", "county", "life_expectancy", "life_expectancy_range"], False),
    ]


def feed_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per loaded column of each feed, and whether the loader would discard the column."""
    parts = []
    for table, df, cols, drops_columns in _profiled_columns(study(spark, root)):
        counts = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(c(n).isNull()).alias(f"z{i}") for i, n in enumerate(cols)],
        )
        long = counts.select(
            "n_rows",
            F.stack(F.lit(len(cols)), *[x for i, n in enumerate(cols) for x in (F.lit(n), F.col(f"z{i}"))]).alias(
                "column", "n_null"
            ),
        )
        parts.append(
            long.select(
                F.lit(table).alias("table"), "column", "n_rows", "n_null",
                ((F.col("n_null") > 0) & F.lit(drops_columns)).alias("dropped"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the encoded category columns with their row counts, before any drop.

    Only the category columns are read.
    """
    t = study(spark, root).tables
    parts = [
        (t.releases, "release_reports", "industry_sector"),
        (t.air, "air_daily", "defining_parameter"),
        (t.incidence, "cancer_incidence", "leading_cancer_sites"),
    ]
    out = None
    for df, table, column in parts:
        counts = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "n_rows")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def release_snap_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per year: reports, reports whose truncated and rounded cells differ, and cells under each rule.

    Reports are first counted per (year, truncated cell, rounded cell), a table bounded by the grid,
    so the distinct-cell counts never expand the raw rows.
    """
    rel = study(spark, root).tables.releases
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    pairs = rel.groupBy(
        F.col("year").cast("int").alias("year"),
        truncate_to_int(lat).alias("tlat"), truncate_to_int(lon).alias("tlon"),
        truncate_to_int(round_to_grid(lat)).alias("rlat"), truncate_to_int(round_to_grid(lon)).alias("rlon"),
    ).agg(F.count(F.lit(1)).alias("n"))
    moved = (F.col("tlat") != F.col("rlat")) | (F.col("tlon") != F.col("rlon"))
    return pairs.groupBy("year").agg(
        F.sum("n").alias("n_reports"),
        F.coalesce(F.sum(F.when(moved, F.col("n"))), F.lit(0)).cast("long").alias("n_moved"),
        F.count_distinct("tlat", "tlon").alias("n_cells_trunc"),
        F.count_distinct("rlat", "rlon").alias("n_cells_round"),
    )


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each cell-year of any grid: which feeds cover it and whether it reaches the panel.

    Of the release reports only year and position are read.
    """
    run = study(spark, root)
    keys = P.KEYS
    air = run.air_grid().select(*keys, F.lit(True).alias("in_air"))
    rel = P.release_cells(run.tables.releases).withColumn("in_release", F.lit(True))
    inc = run.incidence_grid().select(*keys, F.lit(True).alias("in_incidence"))
    life = run.life_grid().select(*P.CELL, F.lit(True).alias("has_life"))
    cover = air.join(rel, keys, "full").join(inc, keys, "full").join(life, P.CELL, "left")
    flags = {n: F.coalesce(F.col(n), F.lit(False)) for n in ("in_air", "in_release", "in_incidence", "has_life")}
    cover = cover.withColumns(flags)
    return cover.select(
        *keys, "in_air", "in_release", "in_incidence", "has_life",
        (F.col("in_air") & F.col("in_release") & F.col("in_incidence") & F.col("has_life")).alias("in_panel"),
    )


def _feed_rows(run) -> list[tuple[str, DataFrame]]:
    """Per feed, ``n`` rows with equal ``year``, ``complete`` and either a place ``key`` or the cell ``lat``, ``lon``.

    The two large feeds are counted in the summaries that their grids use, so their raw rows are read once.
    """
    t = run.tables
    no_key, no_cell = F.lit(None).cast("string").alias("key"), [F.lit(None).cast("int").alias(n) for n in P.CELL]
    all_of_it = F.lit(True).alias("complete")
    air = run.air_summary().select("year", all_of_it, place_key(F.col("state_name"), F.col("county_name")).alias("key"), *no_cell, "n")
    releases = run.release_summary().select("year", all_of_it, no_key, *P.CELL, "n")

    def whole(names: list[str]) -> Column:
        return reduce(and_, [F.col(n).isNotNull() for n in names]).alias("complete")

    metros = t.incidence.groupBy(F.col("year").cast("int").alias("year"), "msa", whole(["year", "msa", "count", "population", "age_adjusted_rate"])).agg(F.count(F.lit(1)).alias("n"))
    keyed = geo.apply_overrides(metros.withColumn("metro_key", normalize_metro(F.col("msa"))), "metro_key", run.overrides(), "key")
    life = t.life.groupBy("state", "county", whole(["state", "county", "life_expectancy", "life_expectancy_range"])).agg(F.count(F.lit(1)).alias("n"))
    return [
        ("air", air), ("release", releases), ("incidence", keyed.select("year", "complete", "key", *no_cell, "n")),
        ("life", life.select(F.lit(None).cast("int").alias("year"), "complete", place_key(F.col("state"), F.col("county")).alias("key"), *no_cell, "n")),
    ]


def feed_losses(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each feed are complete, get a cell, and end up in a cell-year of the merged panel.

    Repeated rows count each time. Rows are first counted per place and year, and only those counts are joined. Tracts
    have no year, so they are in the panel if their cell is.
    """
    run = study(spark, root)
    rows = reduce(DataFrame.unionByName, [df.withColumn("feed", F.lit(feed)) for feed, df in _feed_rows(run)])
    found = run.lookup().where("lat is not null and lon is not null").select(
        F.col("query").alias("key"), *[truncate_to_int(round_to_grid(F.col(n))).alias(f"found_{n}") for n in P.CELL]
    )
    placed = rows.join(found, "key", "left").withColumns({n: F.when(F.col("complete"), F.coalesce(n, f"found_{n}")) for n in P.CELL})
    cell_years = run.panel().select(*P.KEYS)
    cells = cell_years.select(F.lit(None).cast("int").alias("year"), *P.CELL).distinct()
    kept = cell_years.unionByName(cells).select(*[F.col(k).alias(f"panel_{k}") for k in P.KEYS])
    same = F.col("year").eqNullSafe(F.col("panel_year")) & (F.col("lat") == F.col("panel_lat")) & (F.col("lon") == F.col("panel_lon"))
    in_panel = F.col("panel_lat").isNotNull() & (F.col("year").isNotNull() | (F.col("feed") == "life"))

    def rows_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    counts = placed.join(kept, same, "left").groupBy("feed").agg(
        F.sum("n").alias("n_rows"), rows_where(F.col("complete"), "n_complete"),
        rows_where(F.col("lat").isNotNull() & F.col("lon").isNotNull(), "n_placed"), rows_where(in_panel, "n_in_panel"),
    )
    feeds = spark.createDataFrame([("air",), ("release",), ("incidence",), ("life",)], "feed string")
    return feeds.join(counts, "feed", "left").na.fill(0)


def panel_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the plain panel (keys counted) and of the smoothed panel (values only)."""
    run = study(spark, root)
    panel, ema = run.panel(), run.ema_features()
    n_ema_values = len([n for n in ema.columns if n not in P.KEYS])
    a = panel.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("panel").alias("table"), "n_rows", F.lit(len(panel.columns)).alias("n_cols")
    )
    b = ema.where(F.lit(True)).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("ema_panel").alias("table"), "n_rows", F.lit(n_ema_values).alias("n_cols")
    )
    return a.unionByName(b)


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of each smoothed-panel column (key, target or feature) by the script's name rules."""
    run = study(spark, root)
    names = P.KEYS + run.value_columns() + moving_names(run.value_columns(), EMA_LAGS)
    return spark.createDataFrame(roles_of(names), "column string, role string, base boolean")
