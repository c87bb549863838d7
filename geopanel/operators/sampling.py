"""Seeded, exactly sized train/test splits and max-abs scaling.

Splits depend only on the seed and the rows' keys, never on partitioning, so reruns after a lost
executor assign every row the same side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.functions.random import seeded_normal


def stratum_quotas(df: DataFrame, strata: Sequence[str], pct: float = 0.2) -> DataFrame:
    """Train and test rows per stratum for a test share ``pct``.

    With N rows, ``ceil(pct * N)`` are test and T the rest. A stratum of c rows gets
    ``c*T div N`` train rows, and the leftover train rows go one each to the strata with the largest
    ``c*T mod N``, ties to the smaller stratum key. Returns ``(*strata, n_rows, n_train, n_test)``.

    The ranking runs over the strata table, one row per stratum; for grid cells that table is
    bounded by the grid (at most 64,800 one-degree cells), not by the data volume.
    """
    counts = df.groupBy(*[c(s) for s in strata]).agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    total = F.sum("n_rows").over(everything)
    staged = counts.withColumn("__N", total).withColumn(
        "__T", F.col("__N") - F.ceil(F.lit(Decimal(str(pct))) * F.col("__N")).cast("long")
    ).withColumn("__base", F.floor(F.col("n_rows") * F.col("__T") / F.col("__N")).cast("long")).withColumn(
        "__rem", F.pmod(F.col("n_rows") * F.col("__T"), F.col("__N"))
    )
    staged = staged.withColumn("__left", F.col("__T") - F.sum("__base").over(everything))
    order = Window.orderBy(F.col("__rem").desc(), *[c(s).asc() for s in strata])
    ranked = staged.withColumn("__rank", F.row_number().over(order))
    n_train = (F.col("__base") + (F.col("__rank") <= F.col("__left")).cast("long")).alias("n_train")
    return ranked.select(*[c(s) for s in strata], "n_rows", n_train).withColumn(
        "n_test", F.col("n_rows") - F.col("n_train")
    )


def _row_hash(seed: int, keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit("split"), *[c(k) for k in keys])


def stratified_split(df: DataFrame, keys: Sequence[str], strata: Sequence[str], pct: float = 0.2,
                     seed: int = 0) -> DataFrame:
    """``df`` with ``is_test``: exactly the quota of each stratum is test, chosen by a seeded hash
    of the row key ``keys``. Rows of one stratum may fall on both sides."""
    quotas = stratum_quotas(df, strata, pct).select(*strata, "n_train")
    within = Window.partitionBy(*[c(s) for s in strata]).orderBy(_row_hash(seed, keys), *[c(k) for k in keys])
    ranked = df.join(quotas, list(strata), "inner").withColumn("__pos", F.row_number().over(within))
    return ranked.withColumn("is_test", F.col("__pos") > F.col("n_train")).drop("__pos", "n_train")


def group_holdout(df: DataFrame, groups: Sequence[str], pct: float = 0.2, seed: int = 0) -> DataFrame:
    """``df`` with ``is_test``: a seeded choice of ``ceil(pct * k)`` of the k groups is test, whole.

    The choice ranks one row per group, so its size is bounded by the number of groups.
    """
    distinct = df.select(*[c(g) for g in groups]).distinct()
    k_all = F.count(F.lit(1)).over(Window.partitionBy())
    order = Window.orderBy(F.xxhash64(F.lit(int(seed)), F.lit("holdout"), *[c(g) for g in groups]), *[c(g) for g in groups])
    chosen = distinct.withColumn("__k", k_all).withColumn("__rank", F.row_number().over(order)).select(
        *groups, (F.col("__rank") <= F.ceil(F.lit(Decimal(str(pct))) * F.col("__k"))).alias("is_test")
    )
    return df.join(chosen, list(groups), "inner")


def max_abs(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Largest absolute value per column (1 where it is 0 or undefined), in one aggregation."""
    row = df.agg(*[F.max(F.abs(c(n).cast("double"))).alias(f"m{i}") for i, n in enumerate(cols)]).first()
    out = {}
    for i, n in enumerate(cols):
        m = row[f"m{i}"]
        out[n] = float(m) if m not in (None, 0) and not math.isnan(m) else 1.0
    return out


def jitter(x: Column, sigma: float, seed: int, tag: str, keys: Sequence[str]) -> Column:
    """``x + sigma * z`` with ``z`` a seeded standard normal draw per (row key, tag)."""
    return x + F.lit(float(sigma)) * seeded_normal(seed, tag, *[c(k) for k in keys])
