"""A task's share of the rows stays the same when the trip table grows."""

import re

import pytest
from pyspark.sql import functions as F
from tributary.operators import analytics
from tributary.plans import trips


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    monkeypatch.setattr(analytics, "PIECE_BYTES", 4000, raising=False)


def trip_table(spark, folder, lines):
    """Trips made up for the test, 1,000 lines a file, every field with text of its own."""
    rows = spark.range(0, lines, 1, 2).select(
        F.format_string("data/raw/green/%d.csv", F.floor(F.col("id") / 1000)).alias("source_file"),
        (F.col("id") % 1000 + 1).alias("line_number"), F.lit("2024-02-01 00:00:00").cast("timestamp").alias("landed_at"),
        *[F.date_format(F.timestamp_seconds(F.col("id") * 60 + 600 * c.startswith("lpep_d")), "yyyy-MM-dd HH:mm:ss").alias(c)
          if c.endswith("datetime") else (F.col("id") * 7 + i).cast("string").alias(c) for i, c in enumerate(trips.TRIP_FIELDS)])
    rows.write.parquet(f"{folder}/green_trips.parquet")
    return folder


def by_task(df):
    return df.groupBy(F.spark_partition_id().alias("task")).count()


def by_file(df):
    return df.groupBy("_metadata.file_path").count()


def collapsed(spark, folder):
    return by_task(trips._durations(spark, folder))


def distinct_trips(spark, folder):
    return by_file(spark.read.parquet(trips.trip_dedup(spark, folder).inputFiles()[0].rsplit("/", 1)[0]))


@pytest.mark.parametrize("job", [collapsed, distinct_trips])
def test_a_larger_table_gives_more_tasks_not_larger_ones(spark, tmp_dir, job):
    rows = {n: [r["count"] for r in job(spark, trip_table(spark, f"{tmp_dir}/{n}", n)).collect()] for n in (4000, 16000)}
    assert {n: sum(counts) for n, counts in rows.items()} == {4000: 4000, 16000: 16000}
    assert max(rows[16000]) < 2 * max(rows[4000])


def test_more_trips_do_not_make_tasks_sum_more_seconds(spark, tmp_dir):
    """Each trip starts 60 seconds after the one before and lasts 600, so it ends as another one starts."""
    seconds = {}
    for n in (4000, 16000):
        peaks = trips.trip_peak_concurrency(spark, trip_table(spark, f"{tmp_dir}/{n}", n))
        changes = spark.read.parquet(peaks.inputFiles()[0].rsplit("/", 1)[0])
        seconds[n] = [r["count"] for r in by_file(changes).collect()]
        assert sum(seconds[n]) == n + 10 and {r.peak_trips for r in peaks.collect()} == {10}
    assert max(seconds[16000]) < 2 * max(seconds[4000])
