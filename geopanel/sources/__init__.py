"""Readers and writers: the feed tables, raw CSV/TSV/JSON/text feeds and the job outputs."""

from geopanel.sources.tables import read_table
from geopanel.sources.files import (
    load_or_build,
    scan_csv,
    scan_csv_dir,
    scan_gazetteer,
    scan_overrides,
    scan_tsv,
    sink_csv,
    sink_gazetteer,
    sink_rejects,
)

__all__ = [
    "read_table", "load_or_build", "scan_csv", "scan_csv_dir", "scan_gazetteer", "scan_overrides",
    "scan_tsv", "sink_csv", "sink_gazetteer", "sink_rejects",
]
