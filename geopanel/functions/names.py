"""Column-name helpers.

Panel columns carry names such as ``defining_PM2.5``, ``on-site_release_total`` or
``cancer_Urinary Bladder, invasive and in situ``. Spark parses a dot in an unquoted name as a struct
field access, so every reference to a panel column goes through :func:`c`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so that dots, spaces and hyphens are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """Column reference by literal name."""
    return F.col(quote(name))


def safe_aliases(names: Sequence[str], prefix: str = "f") -> dict[str, str]:
    """Map each name to a plain alias (``f0``, ``f1``, ...) for MLlib, which rejects dotted names."""
    return {n: f"{prefix}{i}" for i, n in enumerate(names)}
