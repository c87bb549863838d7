"""The yearly air index of every county, kept up to date while readings and their late revisions arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopanel.functions.scalar import extract_year
from geopanel.session import kept_path
from geopanel.sources.files import newest_version, save_version
from geopanel.sources.tables import stream_table, table_files

#: Rows that agree in these are versions of one reading; a missing site equals another missing site.
READING = ["state_name", "county_name", "date", "defining_site"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def readings_in_force(rows: DataFrame) -> DataFrame:
    """Per reading: its ``version`` in force and ``n_rows``, how many rows there were of it.

    The latest version counts, of equally late ones that with the greatest index. On a stream the readings are keyed
    state, so a revision replaces what it revises whenever it comes. Both values combine inside each task first.
    """
    return rows.groupBy(*READING).agg(F.max(F.struct("received_at", "aqi")).alias("version"), F.count("*").alias("n_rows"))


def yearly_index(readings: DataFrame) -> DataFrame:
    """``aqi`` (mean over readings in force), ``n_readings`` and ``n_replaced`` per county and year."""
    return readings.groupBy("state_name", "county_name", extract_year(F.col("date")).alias("year")).agg(
        F.avg("version.aqi").alias("aqi"), F.count("*").alias("n_readings"), (F.sum("n_rows") - F.count("*")).alias("n_replaced")
    )


def follow_readings(rows: DataFrame, place: str, once: bool = True) -> StreamingQuery:
    """Start writing the changes of readings in the stream ``rows`` below ``place``.

    Every batch adds the readings that it changed, as they now are, under its number. A batch that is repeated after a
    stop writes the same rows again, which changes nothing, so no row is lost or counted twice. With ``once`` the query ends when
    all rows present have been read, otherwise it goes on until it is stopped. The state is kept in RocksDB, so it may be
    larger than the executors' memory.
    """

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(f"{place}/changes/batch={batch}")

    writer = readings_in_force(rows).writeStream.outputMode("update").option("checkpointLocation", f"{place}/progress").foreachBatch(save)
    return (writer.trigger(availableNow=True) if once else writer).start()


def followed_index(spark: SparkSession, place: str) -> DataFrame:
    """The yearly index after all batches that :func:`follow_readings` has written below ``place``."""
    changes = spark.read.parquet(f"{place}/changes")
    latest = changes.groupBy(*READING).agg(F.max_by(F.struct("version", "n_rows"), "batch").alias("now"))
    return yearly_index(latest.select(*READING, "now.*"))


def _place_to_go_on(spark: SparkSession, root: str, base: str) -> str:
    """The folder of the stream that has read nothing but files still present and unchanged, or a new one."""
    files = table_files(spark, root, ["air_daily"])
    known = newest_version(spark, f"{base}/files")
    if known:
        read = spark.read.parquet(known)
        if not read.join(files, ["path", "length", "modificationTime"], "left_anti").take(1):
            place = read.first()["place"]
            save_version(files.withColumn("place", F.lit(place)), f"{base}/files")
            return place
    place = f"{base}/stream-{uuid.uuid4().hex[:12]}"
    save_version(files.withColumn("place", F.lit(place)), f"{base}/files")
    return place


def current_air_index(spark: SparkSession, root: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Mean air index per county as spelled and year, after reading all of ``air_daily`` as a stream.

    Every reading counts once, in its version in force: ``n_readings`` counts them, and ``n_replaced`` all other rows.
    Neither the order of rows nor their batches matter. Progress is kept below ``base`` (default: the work folder), so a
    later run, also after a stop, reads only files added since. If a file it had read was changed or removed, it starts
    anew.
    """
    place = _place_to_go_on(spark, root, base or kept_path(spark, "air-index", root.rstrip("/")))
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    follow_readings(stream_table(session, root, "air_daily", files_per_batch), place).awaitTermination()
    return followed_index(spark, place)
