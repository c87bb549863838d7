"""Grouped aggregates of the panel builders.

Every aggregate is a single ``groupBy().agg()``, so Spark combines partial results inside each
task before the shuffle; a hot key (one county holding a tenth of the rows) is reduced to one row
per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from geopanel.functions.names import c


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Sum numeric columns per key; non-numeric columns are left out."""
    cols = list(cols if cols is not None else numeric_columns(df, keys))
    return df.groupBy(*[c(k) for k in keys]).agg(*[F.sum(c(n)).alias(n) for n in cols])


def group_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Unweighted mean of numeric columns per key."""
    cols = list(cols if cols is not None else numeric_columns(df, keys))
    return df.groupBy(*[c(k) for k in keys]).agg(*[F.avg(c(n)).alias(n) for n in cols])


def cell_totals(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Sum each column over the years of a cell."""
    return group_sum(df, ["lat", "lon"], cols)


def cell_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean of each column over the years of a cell."""
    return group_mean(df, ["lat", "lon"], cols)
