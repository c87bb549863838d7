"""One study run: the feed tables of a root folder and the intermediate tables shared by its jobs.

Category lists are discovered once per run, and the merged panel and its moving-average features
are written as Parquet tables to the session's shared work folder the first time a job needs
them. Later jobs start from those files instead of re-reading the raw feeds,
and a lost executor recomputes from those files rather than from the raw feeds. The large feeds
(air and releases) are read once into small summaries that serve both schema discovery and the
grids.
"""

from __future__ import annotations

import threading
from typing import Any, Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.operators.window import moving_features
from geopanel.plans import panel as P
from geopanel.session import ensure_adaptive, kept_path, materialize, work_dir
from geopanel.sources.files import load_or_build
from geopanel.sources.tables import table_state

EMA_LAGS = (1, 2, 3)
#: Raised whenever the panel's columns or rules change, so that panels saved before are not used any more.
PANEL_FORMAT = 1
FEEDS = (
    "air_daily", "release_reports", "cancer_incidence", "life_tracts", "places", "geocoder_results", "metro_overrides",
)


class StudyRun:
    """Lazily built, memoised tables of one study over one root folder."""

    def __init__(self, spark: SparkSession, root: str, panel_path: str | None, state: tuple[str, ...]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.panel_path = kept_path(spark, "panel", PANEL_FORMAT, *state)
        if panel_path:
            self.panel_path = f"{panel_path.rstrip('/')}/{self.panel_path.rsplit('/', 1)[1]}"
        ensure_adaptive(spark)
        work_dir(spark)
        self.tables = P.FeedTables.read(spark, self.root)
        self._memo: dict[Any, Any] = {}
        self._key_locks: dict[Any, threading.Lock] = {}
        self._lock = threading.Lock()

    def memo(self, key: Any, build: Callable[[], Any]) -> Any:
        """The value built once for ``key``; different keys may build concurrently."""
        with self._lock:
            if key in self._memo:
                return self._memo[key]
            key_lock = self._key_locks.setdefault(key, threading.Lock())
        with key_lock:
            with self._lock:
                if key in self._memo:
                    return self._memo[key]
            value = build()
            with self._lock:
                self._memo[key] = value
            return value

    # one-scan summaries of the large feeds and the schema discovered from them ------------
    def air_summary(self) -> DataFrame:
        return self.memo("air_summary", lambda: materialize(self.spark, P.air_summary(self.tables.air), "air-summary"))

    def release_summary(self, snap: str = "trunc") -> DataFrame:
        return self.memo(
            ("release_summary", snap),
            lambda: materialize(self.spark, P.release_summary(self.tables.releases, snap), "release-summary"),
        )

    def pollutants(self) -> list[str]:
        return self.memo("pollutants", lambda: P.air_schema(self.air_summary()))

    def release_schema(self) -> tuple[list[str], list[str]]:
        return self.memo("release_schema", lambda: P.release_schema(self.release_summary()))

    def sites(self) -> list[str]:
        return self.memo("sites", lambda: P.incidence_sites(self.tables.incidence))

    # lookups -----------------------------------------------------------------
    def lookup(self) -> DataFrame:
        return self.memo("lookup", lambda: self.tables.lookup())

    def overrides(self) -> DataFrame:
        return self.memo("overrides", lambda: self.tables.override_map())

    def air_grid(self) -> DataFrame:
        return P.air_quality_panel(
            self.tables.air, self.lookup(), self.pollutants(), summary=self.air_summary()
        )

    def release_grid(self, snap: str = "trunc") -> DataFrame:
        sectors, measures = self.release_schema()
        return P.release_panel(
            self.tables.releases, sectors, measures, snap=snap, summary=self.release_summary(snap)
        )

    def incidence_grid(self) -> DataFrame:
        return P.incidence_panel(
            self.tables.incidence, self.overrides(), self.lookup(), self.sites(),
        )

    def life_grid(self) -> DataFrame:
        return P.life_expectancy_grid(self.tables.life, self.lookup())

    # shared, materialised tables ---------------------------------------------
    def panel(self) -> DataFrame:
        """The merged panel, from the copy saved for the present state of the feeds or else built and saved."""
        def build() -> DataFrame:
            return P.merged_panel(self.air_grid(), self.release_grid(), self.incidence_grid(), self.life_grid())

        return self.memo("panel", lambda: load_or_build(self.spark, self.panel_path, build, save=True))

    def value_columns(self) -> list[str]:
        return [n for n in self.panel().columns if n not in P.KEYS]

    def ema_features(self) -> DataFrame:
        """Panel plus ema1/ema2/ema3 of every measure per cell in year order, written once per run."""
        return self.memo(
            "ema_features",
            lambda: materialize(
                self.spark, moving_features(self.panel(), self.value_columns(), lags=EMA_LAGS), "ema-features"
            ),
        )


_RUNS: dict[tuple, tuple[tuple, StudyRun]] = {}
_RUNS_LOCK = threading.Lock()


def study(spark: SparkSession, root: str, panel_path: str | None = None) -> StudyRun:
    """The run for ``root`` in this Spark application, created on first use and whenever the feeds change.

    The merged panel is saved below ``panel_path`` (default: the work folder) under a name that depends on the files of
    the feeds. Later runs, other applications included, start from it until one of those files changes.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"), panel_path)
    state = table_state(spark, root, FEEDS)
    with _RUNS_LOCK:
        known, run = _RUNS.get(key, (None, None))
        if run is None or run.spark is not spark or known != state:
            run = StudyRun(spark, root, panel_path, state)
            _RUNS[key] = (state, run)
        return run


def forget_runs() -> None:
    """Drop every memoised run (the next job re-reads its feeds)."""
    with _RUNS_LOCK:
        _RUNS.clear()
