"""Moving averages over each series of a panel (one series per cell, in year order).

The rows are partitioned by series and sorted once. Each task then goes through its rows in order and carries one running
average per column and lag, so every earlier row counts, however long the series, and no series has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from geopanel.functions.names import c, safe_aliases


def running_means(keys: Sequence, values: np.ndarray, decay: np.ndarray, least: np.ndarray, carried: list) -> np.ndarray:
    """Means of ``values`` (rows by columns, NaN for missing) so far in each run of equal ``keys``, per lag.

    A row's weight shrinks by its lag's ``decay`` with each later row; a mean is NaN until ``least`` values were seen.
    ``carried`` holds key, means, weights and counts at the end of the rows before, and is brought up to date.
    """
    out = np.empty((len(decay), *values.shape))
    key, mean, weight, seen = carried
    for i, row in enumerate(values):
        if mean is None or keys[i] != key:
            key, mean = keys[i], np.full(out.shape[::2], np.nan)
            weight, seen = np.zeros_like(mean), np.zeros(len(row))
        there = ~np.isnan(row)
        seen = seen + there
        weight = weight * decay + there
        with np.errstate(invalid="ignore", divide="ignore"):
            moved = np.where(np.isnan(mean), row, mean + (row - mean) / weight)
        mean = np.where(there, moved, mean)
        out[:, i] = np.where(seen >= least, mean, np.nan)
    carried[:] = key, mean, weight, seen
    return out


def moving_names(value_cols: Sequence[str], lags: Sequence[float], use_ema: bool = True) -> list[str]:
    """Names of the columns that :func:`moving_features` appends, in order."""
    return [f"{'ema' if use_ema else 'sma'}{i:g}_{n}" for i in lags for n in value_cols]


def moving_features(
    df: DataFrame,
    value_cols: Sequence[str],
    by: Sequence[str] = ("lat", "lon"),
    order: str = "year",
    lags: Sequence[float] = (1, 2, 3),
    use_ema: bool = True,
) -> DataFrame:
    """Append ``ema<i>_<col>`` (or ``sma<i>_<col>``) for every value column and every lag.

    ``ema<i>`` is the exponentially weighted mean with adjusted weights: ``sum_j r^(t-j) x_j / sum_j r^(t-j)`` over the
    series' rows ``j <= t`` with a value, where ``r = i/(1+i)``. ``sma<i>`` is the plain mean of all values so far, null
    until there are ``i``. A row without a value ages the earlier ones and repeats their mean; before the first value the
    mean is null. NaN counts as missing.

    Base columns come first, then one block per lag. ``(by, order)`` must be unique. Value columns are doubles.
    """
    value_cols = list(value_cols)
    decay = np.array([[i / (1.0 + i) if use_ema else 1.0] for i in lags])
    least = np.array([[1 if use_ema else i] for i in lags])
    names = moving_names(value_cols, lags, use_ema)
    plain = safe_aliases([*df.columns, *names])  # rows cannot be handed to Python under names that hold a dot
    rows = df.select(*[(c(n).cast("double") if n in value_cols else c(n)).alias(plain[n]) for n in df.columns])
    series = [plain[b] for b in by]

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = [None, None, None, None]
        for batch in batches:
            keys = list(zip(*[batch.column(b).to_pylist() for b in series], strict=True))
            values = np.column_stack([batch.column(plain[n]).to_numpy(zero_copy_only=False) for n in value_cols])
            means = running_means(keys, values, decay, least, carried)
            added = [pa.array(means[i, :, j], from_pandas=True) for i in range(len(lags)) for j in range(len(value_cols))]
            yield pa.RecordBatch.from_arrays(batch.columns + added, names=list(plain.values()))

    ordered = rows.repartition(*series).sortWithinPartitions(*series, plain[order])
    schema = StructType(rows.schema.fields + [StructField(plain[n], DoubleType()) for n in names])
    return ordered.mapInArrow(smooth, schema).toDF(*df.columns, *names)
