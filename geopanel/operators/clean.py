"""Projections, null handling and category encodings (the feeds' cleaning steps)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.functions.names import c


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names`` in that order; a missing name is an error that names it."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[c(n) for n in names])


def strip_header_prefixes(names: Iterable[str]) -> list[str]:
    """Raw release headers such as ``"5. 5.1 - FUGITIVE AIR"`` to ``"fugitive air"``.

    Keeps the text after the last ``' - '``, then after the last ``'. '``, in lower case.
    """
    out = [n.split(" - ")[-1].split(". ")[-1].lower() for n in names]
    if len(set(out)) != len(out):
        raise ValueError(f"header prefixes collide after stripping: {out}")
    return out


def snake_case_headers(names: Iterable[str]) -> list[str]:
    """Spaces to ``_`` and lower case; hyphens stay."""
    return [n.replace(" ", "_").lower() for n in names]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Iterable[str] = (), containing: Iterable[str] = ()) -> DataFrame:
    """Drop columns by exact name and by name substring."""
    names = set(names)
    subs = list(containing)
    keep = [n for n in df.columns if n not in names and not any(s in n for s in subs)]
    return df.select(*[c(n) for n in keep])


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> dict[str, int]:
    """Nulls per column, in one aggregation job."""
    cols = list(cols if cols is not None else df.columns)
    row = df.agg(*[F.count_if(c(n).isNull()).alias(f"n{i}") for i, n in enumerate(cols)]).first()
    return {n: int(row[f"n{i}"]) for i, n in enumerate(cols)}


def drop_null_columns(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Drop every column (of ``cols``, default all) holding at least one null.

    Returns the narrowed frame and the dropped names, so callers can name a column they needed.
    """
    counts = null_counts(df, cols)
    dropped = [n for n, k in counts.items() if k > 0]
    return df.drop(*dropped) if dropped else df, dropped


def drop_null_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows where every column of ``cols`` (default all) is non-null.

    Written as one conjunction so the filter merges with others and reaches the scan.
    """
    cols = list(cols if cols is not None else df.columns)
    if not cols:
        return df
    cond = c(cols[0]).isNotNull()
    for n in cols[1:]:
        cond = cond & c(n).isNotNull()
    return df.where(cond)


def discover_categories(
    df: DataFrame, column: str, check_null: Sequence[str] = ()
) -> tuple[list[str], dict[str, int], dict[str, int]]:
    """Distinct non-null values of ``column`` with row counts, plus null counts of ``check_null``.

    One distributed aggregation answers both questions; one row per category comes back to the
    driver, because every category becomes a column.
    Values are sorted by code point, so encoded columns come out in a stable order.
    """
    agg = df.groupBy(c(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(c(n).isNull()).alias(f"z{i}") for i, n in enumerate(check_null)],
    )
    rows = agg.collect()
    values = sorted(r.value for r in rows if r.value is not None)
    counts = {r.value: int(r.n_rows) for r in rows if r.value is not None}
    nulls = {n: sum(int(r[f"z{i}"]) for r in rows) for i, n in enumerate(check_null)}
    return values, counts, nulls


def one_hot(column: Column, values: Sequence[str], prefix: str) -> list[Column]:
    """One 0/1 column ``<prefix>_<value>`` per value; a null category gives all zeros."""
    return [column.eqNullSafe(F.lit(v)).cast("int").alias(f"{prefix}_{v}") for v in values]


def weighted_one_hot(column: Column, values: Sequence[str], weight: Column, prefix: str) -> list[Column]:
    """:func:`one_hot` times ``weight``; a null weight makes every indicator of the row null."""
    return [(column.eqNullSafe(F.lit(v)).cast("long") * weight).alias(f"{prefix}_{v}") for v in values]


# Name terms that mark a panel column as a modelling target, in the script's preset.
SCRIPT_TARGET_TERMS = ("age-adjusted_rate", "count", "cancer", "population")
# The notebook's preset adds life expectancy to the targets.
NOTEBOOK_TARGET_TERMS = SCRIPT_TARGET_TERMS + ("life_expectancy",)
PANEL_KEYS = ("year", "lat", "lon")


def is_target(name: str, terms: Sequence[str] = SCRIPT_TARGET_TERMS) -> bool:
    """Case-sensitive substring match of any target term."""
    return any(t in name for t in terms)


def is_base_target(name: str) -> bool:
    """A target that is not itself a moving average (no ``ema1_``..``sma3_`` prefix)."""
    return not any(name.startswith(f"{kind}{i}_") for kind in ("ema", "sma") for i in (1, 2, 3))


def column_roles(
    names: Sequence[str], terms: Sequence[str] = SCRIPT_TARGET_TERMS, keys: Sequence[str] = PANEL_KEYS
) -> list[tuple[str, str, bool]]:
    """``(column, role, base)`` per name: role is key, target or feature."""
    out = []
    for n in names:
        if n in keys:
            out.append((n, "key", False))
        elif is_target(n, terms):
            out.append((n, "target", is_base_target(n)))
        else:
            out.append((n, "feature", False))
    return out
