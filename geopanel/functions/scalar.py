"""Scalar column transforms used by the feed loaders.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (Python's str.strip() semantics for ASCII input).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_all(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def nan_to_null(col: Column) -> Column:
    """Treat NaN as missing, as the study's tabular inputs do."""
    return F.nanvl(col, F.lit(None).cast("double"))


def extract_year(date: Column) -> Column:
    """Year of a ``YYYY-MM-DD`` string: the integer before the first ``-``.

    The rest of the string is not validated; a non-numeric prefix gives null.
    """
    return F.substring_index(date, "-", 1).try_cast("int")


def place_key(state: Column, county: Column) -> Column:
    """Gazetteer key ``"<state>, <county>"``; null when either part is null."""
    return F.concat(state, F.lit(", "), county)


def stratum_key(lat: Column, lon: Column) -> Column:
    """Text key ``"<lat> <lon>"`` of a grid cell."""
    return F.concat_ws(" ", lat.cast("string"), lon.cast("string"))


def split_range(rng: Column) -> tuple[Column, Column]:
    """Split a ``"lo-hi"`` band at its first ``-`` into (lo, hi) doubles, each trimmed.

    ``" 79.5 - 81.4"`` gives (79.5, 81.4). Malformed numbers raise under ANSI mode, as the
    band is expected to be well formed.
    """
    lo = strip_all(F.substring_index(rng, "-", 1)).cast("double")
    hi = strip_all(F.substring(rng, F.instr(rng, "-") + 1, 1 << 20)).cast("double")
    return lo, hi


def normalize_metro(msa: Column) -> Column:
    """Normalise a raw metro-area name into the gazetteer's metro key.

    Every ``-`` becomes a space. A name without a comma is returned as is. Otherwise the key is the
    first two white-space tokens of the whole name, joined by one space, then ``", "``, then the
    first token of the text between the first and second comma. Commas inside tokens are kept, so
    ``"Alpha-Beta, XY"`` gives ``"Alpha Beta,, XY"`` and ``"Alpha, XY-ZW"`` gives
    ``"Alpha, XY, XY"``. A null name, or nothing but spaces after the comma, gives null.
    """
    s = F.regexp_replace(msa, "-", " ")
    tokens = F.split(strip_all(s), r"\s+")
    head = F.array_join(F.slice(tokens, 1, 2), " ")
    after_comma = F.regexp_replace(F.split_part(s, F.lit(","), F.lit(2)), r"^\s+", "")
    state = F.regexp_extract(after_comma, r"^(\S+)", 1)
    with_comma = F.when(state == "", F.lit(None).cast("string")).otherwise(
        F.concat(head, F.lit(", "), state)
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).when(
        F.instr(s, ",") == 0, s
    ).otherwise(with_comma)


def round_to_grid(x: Column, prec: int = 0) -> Column:
    """Round half to even at ``prec`` decimals, keeping nulls (40.5 -> 40, 41.5 -> 42)."""
    return F.bround(x, prec)


def truncate_to_int(x: Column) -> Column:
    """Integer part toward zero (40.7 -> 40, -73.9 -> -73)."""
    return x.cast("double").cast("int")


def unpack_coordinates(pair: Column) -> tuple[Column, Column]:
    """``[lat, lon]`` array into (lat, lon); missing elements give null."""
    return F.get(pair, 0).cast("double"), F.get(pair, 1).cast("double")
