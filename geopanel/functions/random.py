"""Seeded pseudo-random draws that depend only on a seed and a row's key.

A draw is a hash of the seed, a stream tag and the key columns, so the same input gives the same
values however the data is partitioned or re-executed after a lost executor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def seeded_uniform(seed: int, tag: str, *keys: Column) -> Column:
    """Uniform draw in (0, 1) from the top 53 bits of ``xxhash64(seed, tag, *keys)``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def seeded_normal(seed: int, tag: str, *keys: Column) -> Column:
    """Standard normal draw by the Box-Muller transform of two seeded uniforms."""
    u1 = seeded_uniform(seed, tag + "#1", *keys)
    u2 = seeded_uniform(seed, tag + "#2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
