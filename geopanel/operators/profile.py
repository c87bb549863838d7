"""Column profiles of a panel: shape, variances, correlations, histograms and 2-D densities.

Each profile is one aggregation pass over the data that yields one row per column or bin; only
bin bounds (two numbers per measure) are read back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.functions.names import c

N_BINS = 10


def _pairs(df: DataFrame, cols: Sequence[str], *carry: Column) -> DataFrame:
    """``(__k, __x)`` per row and column (column index, value as double), plus ``carry`` columns.

    Profiling a few hundred columns this way plans a handful of aggregates over one long table
    instead of one wide aggregate with an expression per column and statistic.
    """
    return df.select(*carry, F.posexplode(F.array(*[c(n).cast("double") for n in cols])).alias("__k", "__x"))


def _named(cols: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in cols]), F.col("__k") + 1)


def column_variance(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample variance (divisor n - 1) of each column over its non-null values, null below two."""
    stats = _pairs(df, cols).groupBy("__k").agg(F.var_samp("__x").alias("variance"))
    return stats.select(_named(cols).alias("column"), "variance")


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null for a constant side or under two rows."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def target_correlation(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Pearson r of each column with ``target``; the target itself gets exactly 1 when it varies."""
    pairs = _pairs(df, cols, c(target).cast("double").alias("__y"))
    stats = pairs.groupBy("__k").agg(
        pearson(F.col("__x"), F.col("__y")).alias("r"), F.var_samp("__y").alias("__vy")
    )
    name = _named(cols)
    r = F.when(name == F.lit(target), F.when(F.col("__vy") > 0, F.lit(1.0))).otherwise(F.col("r"))
    return stats.select(name.alias("column"), r.alias("r"))


def top_by(df: DataFrame, value: str, n: int, descending: bool, name_col: str = "column") -> DataFrame:
    """The ``n`` rows with the largest (or smallest) ``value``; nulls last, ties by smaller name.

    Meant for per-column profiles, whose size is bounded by the schema.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.orderBy(order, F.col(name_col).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def variance_extremes(variances: DataFrame, n: int = 10) -> DataFrame:
    """``n`` highest-variance columns (side 'high') and ``n`` lowest (side 'low')."""
    high = top_by(variances, "variance", n, True).withColumn("side", F.lit("high"))
    low = top_by(variances, "variance", n, False).withColumn("side", F.lit("low"))
    return high.unionByName(low).select("side", "rank", "column", "variance")


def top_correlations(correlations: DataFrame, n: int = 20) -> DataFrame:
    """``n`` columns with the highest signed r."""
    return top_by(correlations, "r", n, True).select("rank", "column", "r")


def bin_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """``(lo, hi)`` per column from its min and max; a constant column spans value +/- 0.5."""
    row = df.agg(*[x for i, n in enumerate(cols) for x in (F.min(c(n)).alias(f"a{i}"), F.max(c(n)).alias(f"b{i}"))]).first()
    out = {}
    for i, n in enumerate(cols):
        lo, hi = row[f"a{i}"], row[f"b{i}"]
        if lo is None:
            out[n] = (None, None)
        elif lo == hi:
            out[n] = (float(lo) - 0.5, float(hi) + 0.5)
        else:
            out[n] = (float(lo), float(hi))
    return out


def bin_index(x: Column, lo: float, hi: float, n_bins: int = N_BINS) -> Column:
    """Equal-width bin 1..n of ``x`` in ``[lo, hi]``; the last bin also holds ``hi``."""
    w = (hi - lo) / n_bins
    k = F.floor((x.cast("double") - F.lit(lo)) / F.lit(w)).cast("int") + 1
    return F.least(F.greatest(k, F.lit(1)), F.lit(n_bins))


def histogram(spark: SparkSession, df: DataFrame, cols: Sequence[str], labels: Sequence[str] | None = None,
              n_bins: int = N_BINS) -> DataFrame:
    """``(measure, bin, lower, upper, n_cells)`` for every bin of every column, empty bins included."""
    labels = list(labels or cols)
    bounds = bin_bounds(df, cols)
    parts = []
    for n, label in zip(cols, labels):
        lo, hi = bounds[n]
        if lo is None:
            continue
        w = (hi - lo) / n_bins
        counts = (
            df.where(c(n).isNotNull())
            .select(bin_index(c(n), lo, hi, n_bins).alias("bin"))
            .groupBy("bin").agg(F.count(F.lit(1)).alias("n_cells"))
        )
        bins = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
        full = bins.join(counts, "bin", "left").select(
            F.lit(label).alias("measure"), "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
            F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
        )
        parts.append(full)
    if not parts:  # no column holds a value
        return spark.createDataFrame([], "measure string, bin int, lower double, upper double, n_cells long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scatter_density(df: DataFrame, x_cols: Sequence[str], y: str, n_bins: int = N_BINS) -> DataFrame:
    """Count and mean ``y`` per 2-D bin of (x, y), for each x column; only non-empty bins."""
    bounds = bin_bounds(df, list(x_cols) + [y])
    ylo, yhi = (0.0, 1.0) if None in bounds[y] else bounds[y]
    parts = []
    for x in x_cols:
        xlo, xhi = (0.0, 1.0) if None in bounds[x] else bounds[x]  # without values no row is left to bin
        rows = df.where(c(x).isNotNull() & c(y).isNotNull()).select(
            bin_index(c(x), xlo, xhi, n_bins).alias("x_bin"),
            bin_index(c(y), ylo, yhi, n_bins).alias("y_bin"),
            c(y).cast("double").alias("__y"),
        )
        parts.append(
            rows.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("__y").alias("mean_y"))
            .select(F.lit(x).alias("x_column"), "x_bin", "y_bin", "n_rows", "mean_y")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
