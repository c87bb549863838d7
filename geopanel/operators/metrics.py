"""Regression scores computed as aggregates over ``(target, actual, predicted)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_scores(pred: DataFrame, target: str = "target", actual: str = "actual",
                      predicted: str = "predicted") -> DataFrame:
    """Per target: ``mse`` and ``r2 = 1 - SSE/SST`` about the mean of the actual values.

    A constant actual scores r2 = 1 when predicted exactly and 0 otherwise.
    """
    err = F.col(actual) - F.col(predicted)
    agg = pred.groupBy(target).agg(
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(actual) * F.count(actual)).alias("sst"),
    )
    r2 = (
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
        .when(F.col("sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(F.col(target).alias("target"), "mse", r2.alias("r2"))
