"""Amounts and rankings keep every row, whatever its size."""

import os

from pyspark.sql import functions as F

from tributary.functions.parse import text_to_double
from tributary.operators.analytics import exact_sum
from tributary.plans import trending, trips
from tributary.sinks.files import write_parquet


def _trips(spark, *rows):
    columns = ["source_file", "line_number", "landed_at", *trips.TRIP_FIELDS]
    schema = ", ".join(f"{c} {'bigint' if c == 'line_number' else 'timestamp' if c == 'landed_at' else 'string'}" for c in columns)
    base = {"source_file": f"{trips.GREEN_PREFIX}green_tripdata_2024-01_1.csv"}
    return spark.createDataFrame([tuple((base | {"line_number": i} | r).get(c) for c in columns) for i, r in enumerate(rows)], schema)


def test_sums_keep_huge_and_tiny_amounts(spark):
    df = spark.createDataFrame([("huge", 1e23), ("huge", 5.0), ("tiny", 4e-7), ("tiny", 4e-7), ("plain", 0.1), ("plain", 0.2),
                                ("none", None)], "k string, v double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got == {"huge": 1e23, "tiny": 8e-7, "plain": 0.3, "none": None}


def test_all_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\t7.5\n",)], "v string")
    assert df.select(text_to_double("v")).first()[0] == 7.5


def test_a_bad_month_in_a_file_name_is_no_error(spark, tmp_dir):
    _trips(spark, {"source_file": f"{trips.GREEN_PREFIX}green_tripdata_2024-13_1.csv"}).write.parquet(f"{tmp_dir}/green_trips.parquet")
    row = trips.trip_file_audit(spark, tmp_dir).first()
    assert row["file_month"] == "2024-13" and row["days_late"] is None


def test_tag_pairs_of_a_region_with_few_common_pairs(spark, tmp_dir):
    # made-up videos: the most common tags never meet, the rare ones do
    videos = [(f"v{i}", f'"common{i % 3}"') for i in range(30)] + [("w1", '"a"|"b"'), ("w2", '"a"|"b"|"c"')]
    spark.createDataFrame([("us", v, t) for v, t in videos], "region string, video_id string, tags string").write.parquet(
        f"{tmp_dir}/video_stats.parquet")
    got = {(r["tag_a"], r["tag_b"]): r["videos"] for r in trending.video_tag_pairs(spark, tmp_dir, seed_tags=3).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_dir):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        df = spark.range(0, 200_000, 1, 8).select(F.xxhash64("id").alias("v"), F.lit("us").alias("region"))
        write_parquet(df, f"{tmp_dir}/split", partition_by=["region"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(spark.read.parquet(f"{tmp_dir}/split").inputFiles()) > 1


def test_landed_video_text_keeps_its_spaces(spark, tmp_dir):
    # a made-up title with padding
    os.makedirs(f"{tmp_dir}/flat")
    with open(f"{tmp_dir}/flat/USvideos_01.csv", "w") as out:
        out.write("line_number,video_id,trending_date,title\n1,v1,2024-01-01,  padded title \n")
    trending.land_regional_files(spark, f"{tmp_dir}/flat", f"{tmp_dir}/raw")
    back = spark.read.option("header", True).csv(f"{tmp_dir}/raw")
    assert [r["title"] for r in back.collect()] == ["  padded title "]
