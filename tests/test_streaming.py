"""The streamed air index: any order, any batches, stops and changed files give what one batch gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geopanel.sources.tables import read_table, stream_table, table_path
from geopanel.streaming.air import current_air_index, follow_readings, followed_index, readings_in_force, yearly_index


def batch_result(rows):
    return sorted(yearly_index(readings_in_force(rows)).collect(), key=str)


@pytest.fixture
def feed(spark, data_dir, tmp_path):
    """The air feed dealt over several files, and a function that adds one more."""
    rows = read_table(spark, f"{data_dir}/sf0.001", "air_daily")
    path = table_path(str(tmp_path), "air_daily")
    # Latest rows first, so that most revisions arrive before what they revise.
    rows.where("county_name < 'P'").repartitionByRange(5, F.col("received_at").desc()).write.parquet(path)
    return str(tmp_path), lambda: rows.where("county_name >= 'M'").coalesce(1).write.mode("append").parquet(path)


def test_later_runs_read_only_new_files(spark, feed, tmp_path):
    root, add_file = feed
    base = str(tmp_path / "kept")

    def run():
        return sorted(current_air_index(spark, root, base, files_per_batch=2).collect(), key=str)

    assert run() == batch_result(read_table(spark, root, "air_daily"))
    batches = set(os.listdir(f"{[d for d in (tmp_path / 'kept').glob('stream-*')][0]}/changes"))
    assert run() == batch_result(read_table(spark, root, "air_daily"))
    add_file()
    assert run() == batch_result(read_table(spark, root, "air_daily"))
    streams = list((tmp_path / "kept").glob("stream-*"))
    new = set(os.listdir(f"{streams[0]}/changes")) - batches
    assert len(streams) == 1 and len([b for b in new if b.startswith("batch=")]) == 1


def test_repeated_batch_after_a_stop(spark, feed, tmp_path):
    root, _ = feed
    place = str(tmp_path / "place")
    follow_readings(stream_table(spark, root, "air_daily", 2), place).awaitTermination()
    before = sorted(followed_index(spark, place).collect(), key=str)
    # As if the application had stopped after writing the last batch but before noting that it was done.
    last = max(os.listdir(f"{place}/progress/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        os.remove(f"{place}/progress/commits/{name}")
    follow_readings(stream_table(spark, root, "air_daily", 2), place).awaitTermination()
    assert sorted(followed_index(spark, place).collect(), key=str) == before == batch_result(read_table(spark, root, "air_daily"))


def test_changed_file_starts_anew(spark, feed, tmp_path):
    root, _ = feed
    base = str(tmp_path / "kept")
    current_air_index(spark, root, base).count()
    rows = read_table(spark, root, "air_daily").where("aqi < 60").coalesce(1).collect()
    spark.createDataFrame(rows, read_table(spark, root, "air_daily").schema).write.mode("overwrite").parquet(table_path(root, "air_daily"))
    assert sorted(current_air_index(spark, root, base).collect(), key=str) == batch_result(read_table(spark, root, "air_daily"))
