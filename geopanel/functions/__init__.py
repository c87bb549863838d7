"""Column expressions: name quoting, scalar transforms and seeded random draws."""

from geopanel.functions.names import c, quote, safe_aliases
from geopanel.functions.scalar import (
    extract_year,
    nan_to_null,
    normalize_metro,
    place_key,
    round_to_grid,
    split_range,
    stratum_key,
    strip_all,
    truncate_to_int,
    unpack_coordinates,
)
from geopanel.functions.random import seeded_normal, seeded_uniform

__all__ = [
    "c", "quote", "safe_aliases", "extract_year", "nan_to_null", "normalize_metro", "place_key",
    "round_to_grid", "split_range", "stratum_key", "strip_all", "truncate_to_int",
    "unpack_coordinates", "seeded_normal", "seeded_uniform",
]
