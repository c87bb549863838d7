"""Jobs over the facility release reports: who emits most, which substances follow the cancer rate, which are misplaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.functions.scalar import truncate_to_int
from geopanel.plans import panel as P
from geopanel.plans.context import study
from geopanel.session import materialize, new_path
from geopanel.sources.tables import read_table

GRAMS_PER_POUND = 453.59237
#: Sums of amounts are rounded to this many decimals before they are ranked, so that equal sums stay equal in any order.
SUM_DECIMALS = 6


def _cell_year() -> list:
    return [F.col("year").cast("int").alias("year"), truncate_to_int(F.col("latitude")).alias("lat"), truncate_to_int(F.col("longitude")).alias("lon")]


def top_emitters(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` facilities with the largest yearly releases of each grid cell, and their ``share`` of its total.

    Ties go to the smaller facility id. The share is null where the cell's total is 0. Reports are summed per facility
    before anything else; each task then passes on only its best ``n`` of a cell, so no cell gathers in one place.
    """
    reports = read_table(spark, root, "release_reports").select(*_cell_year(), "facility_id", F.col("total_releases").cast("double").alias("amount"))
    sums = reports.groupBy(*P.KEYS, "facility_id").agg(F.sum("amount").alias("amount"))
    sums = materialize(spark, sums.withColumn("amount", F.round("amount", SUM_DECIMALS)), "facility-releases")
    order = Window.partitionBy(*P.KEYS).orderBy(F.col("amount").desc(), "facility_id")
    best = sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    totals = sums.groupBy(*P.KEYS).agg(F.sum("amount").alias("total"))
    return best.join(totals, P.KEYS).select(
        *P.KEYS, "rank", "facility_id", F.col("amount").alias("total_releases"), F.try_divide("amount", "total").alias("share")
    )


def sparse_correlation(present: DataFrame, by: str, x: str, y: str, n_all: int, mean_y: float, squares_y: float) -> DataFrame:
    """Correlation of ``x`` and ``y`` per ``by`` over ``n_all`` rows, of which ``present`` holds those with an ``x``.

    ``x`` is 0 in all other rows, which are never written out. What they add follows from the number of rows, the mean
    of ``y`` and ``squares_y``, the sum of its squared deviations. ``r`` is null if ``x`` or ``y`` is constant. Also returns
    ``total``, the sum of ``x``, and ``n_present``.
    """
    n, mean_x = F.count(x), F.avg(x)
    spread_x = F.var_pop(x) * n + n * mean_x * mean_x * (1 - n / F.lit(float(max(1, n_all))))
    together = F.covar_pop(x, y) * n + n * mean_x * (F.avg(y) - F.lit(mean_y))
    constant = ((F.min(x) == F.max(x)) & ((n == n_all) | (F.max(x) == 0))) | F.lit(squares_y == 0)
    r = F.when(~constant, F.try_divide(together, F.sqrt(spread_x * F.lit(squares_y))))
    return present.groupBy(by).agg(F.coalesce(F.sum(x), F.lit(0.0)).alias("total"), n.alias("n_present"), F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"))


def carcinogen_rate_links(spark: SparkSession, root: str) -> DataFrame:
    """Per carcinogenic substance: its ``pounds`` released in the panel, the cell-years with reports, and how closely
    (``r``) the amount follows the age-adjusted cancer rate over all cell-years of the panel.

    Cell-years without a report of the substance count with an amount of 0. Grams are converted. ``r`` is null if the
    amount or the rate is constant.
    """
    rates = study(spark, root).panel().select(*P.KEYS, c("age-adjusted_rate").alias("rate"))
    n, mean, spread, least, most = rates.agg(F.count("*"), F.avg("rate"), F.var_pop("rate") * F.count("*"), F.min("rate"), F.max("rate")).first()
    amount = F.col("total_releases").cast("double") / F.when(F.col("unit_of_measure") == "Grams", GRAMS_PER_POUND).otherwise(1.0)
    reports = read_table(spark, root, "release_reports").where("carcinogen = 'YES'").select(*_cell_year(), "chemical", amount.alias("amount"))
    amounts = reports.groupBy("chemical", *P.KEYS).agg(F.sum("amount").alias("amount"))
    in_panel = amounts.join(rates, P.KEYS, "left").withColumn("amount", F.when(F.col("rate").isNotNull(), F.col("amount")))
    links = sparse_correlation(in_panel, "chemical", "amount", "rate", n, mean or 0.0, 0.0 if least == most else spread)
    return links.select("chemical", F.col("total").alias("pounds"), F.col("n_present").alias("n_cell_years"), "r")


def usual_cells(filed: DataFrame) -> DataFrame:
    """The cell (``cell_lat``, ``cell_lon``) that more than half of a facility's reports with a known position share.

    ``filed`` holds ``facility_id``, ``filed_lat`` and ``filed_lon``. Facilities without such a cell have no row.
    """
    counts = filed.where("filed_lat is not null").groupBy("facility_id", "filed_lat", "filed_lon").agg(F.count("*").alias("n"))
    most = counts.groupBy("facility_id").agg(F.sum("n").alias("n_known"), F.max(F.struct("n", "filed_lat", "filed_lon")).alias("most"))
    return most.where("2 * most.n > n_known").select("facility_id", F.col("most.filed_lat").alias("cell_lat"), F.col("most.filed_lon").alias("cell_lon"))


def misplaced_reports(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Reports filed away from their facility's usual grid cell, without a position, or of a facility without such a cell.

    All reports are written below ``path`` (default: a fresh folder under the work folder) in one pass. ``placement=placed``
    holds those whose facility has a usual cell, each with that cell as ``cell_lat`` and ``cell_lon``, so that misplaced ones
    are moved there. ``placement=quarantine`` holds the others. A report at latitude and longitude 0 has no known position.
    """
    known = (F.col("latitude") != 0) | (F.col("longitude") != 0)
    reports = read_table(spark, root, "release_reports").withColumns(
        {"filed_lat": F.when(known, truncate_to_int(F.col("latitude"))), "filed_lon": F.when(known, truncate_to_int(F.col("longitude")))}
    )
    placed = reports.join(usual_cells(reports), "facility_id", "left")
    path = path or new_path(spark, "placed-reports")
    kind = F.when(F.col("cell_lat").isNotNull(), "placed").otherwise("quarantine")
    placed.withColumn("placement", kind).write.mode("errorifexists").partitionBy("placement").parquet(path)
    at_home = (F.col("filed_lat") == F.col("cell_lat")) & (F.col("filed_lon") == F.col("cell_lon"))
    written = spark.read.schema(placed.schema).parquet(path)
    return written.where(~F.coalesce(at_home, F.lit(False))).select("report_id", "facility_id", "filed_lat", "filed_lon", "cell_lat", "cell_lon")
