"""Crawled partition columns, tables loaded in batches, and null columns."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tributary.operators.cleanse import drop_null_fields
from tributary.plans import trending
from tributary.lake import Lake
from tributary.sinks.files import write_table
from tributary.sources.catalog import crawl_schema
from tributary.sources.deliveries import read_deliveries, take_deliveries


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_crawl_reports_folder_keys_as_partition_columns(spark, tmp_dir, fmt):
    rows = spark.createDataFrame([("us", 7, "\t12 ", "x"), ("gb", 8, "3", "true")], "region string, part int, n string, t string")
    writer = rows.write.partitionBy("region", "part")
    (writer.option("header", True).option("ignoreLeadingWhiteSpace", False) if fmt == "csv" else writer).format(fmt).save(f"{tmp_dir}/t")
    found = [tuple(r)[1:] for r in crawl_schema(spark, f"{tmp_dir}/t", fmt).collect()]
    types = ("bigint", "string", "string", "bigint") if fmt == "csv" else ("string", "string", "string", "int")
    assert found == [(c, t, c in ("region", "part")) for c, t in zip(("n", "t", "region", "part"), types)]


def test_raw_videos_are_registered_by_region(spark, tmp_dir):
    header = ",".join(trending.VIDEO_COLUMNS[:-1])

    def land(region, lines):
        os.makedirs(f"{tmp_dir}/raw/region={region}")
        with open(f"{tmp_dir}/raw/region={region}/v.csv", "w") as out:
            out.write("\n".join([header, *lines]) + "\n")

    line = 'a1,2024-01-02,"Title, with ""quotes""\nand a break",ch,5,,t,10,1,0,3,False,True,false,'
    lake = Lake(root=str(tmp_dir), raw_db="raw_by_region")
    land("us", [line, line])
    crawl = trending.register_raw_videos(spark, f"{tmp_dir}/raw", lake).collect()
    assert [(r["column_name"], r["is_partition"]) for r in crawl] == [(c, c == "region") for c in trending.VIDEO_COLUMNS]
    assert {r["column_name"]: r["data_type"] for r in crawl}["views"] == "bigint"
    assert spark.table("raw_by_region.videos").count() == 2
    land("gb", [line])
    trending.register_raw_videos(spark, f"{tmp_dir}/raw", lake)
    table = spark.table("raw_by_region.videos")
    assert {tuple(r) for r in table.groupBy("region").count().collect()} == {("us", 2), ("gb", 1)}
    assert [os.path.basename(os.path.dirname(f)) for f in table.where("region = 'gb'").inputFiles()] == ["region=gb"]


def load(spark, path, *batches, rows=20):
    for b in batches:
        spark.range(b * 100, b * 100 + rows, numPartitions=2).withColumn("text", F.lit("x")).write.mode("overwrite").parquet(f"{path}/batch={b}")


def trip_lines(spark, lines):
    day = datetime.datetime(2024, 2, 1)
    fields = ("lpep_pickup_datetime", "pulocationid", "trip_type", "payment_type", "fare_amount")
    return spark.createDataFrame([(f"data/raw/green/{f}.csv", n, day, "2024-01-05 10:00:00", "82", "1", "1", fare) for f, n, fare in lines],
                                 "source_file string, line_number long, landed_at timestamp, " + ", ".join(f"{f} string" for f in fields))


def test_columns_used_late_are_kept(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") == 4999, 1).alias("late"), F.lit(None).cast("int").alias("never"))
    assert drop_null_fields(rows).columns == ["id", "late"]


def test_replaced_files_replace_their_own_rows(spark, tmp_dir):
    def land(name, *ids):
        pq.write_table(pa.table({"id": pa.array(ids, pa.int64())}), f"{tmp_dir}/{name}.parquet")

    def take():
        return take_deliveries(spark, f"{tmp_dir}/*.parquet", f"{tmp_dir}/table", lambda files: spark.read.parquet(*files).select("id", "_metadata"))

    table = lambda: sorted(r["id"] for r in read_deliveries(spark, f"{tmp_dir}/table").collect())
    land("a", 1, 2, 2)
    land("b", 3)
    land("c", 4)
    assert take() == 3 and take() == 0 and table() == [1, 2, 2, 3, 4]
    land("a", 5, 6, 6, 7)
    land("b")  # now without rows
    # a run that stopped before it listed its files
    spark.range(3).withColumn("file", F.lit(f"{tmp_dir}/a.parquet")).write.parquet(f"{tmp_dir}/table/delivery=2")
    assert table() == [1, 2, 2, 3, 4]
    assert take() == 2 and take() == 0 and table() == [4, 5, 6, 6, 7]


def test_bucketed_tables_join_and_sum_without_a_shuffle(spark, tmp_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed")
    for name in ("trips", "zones"):
        write_table(spark.range(500).selectExpr("id % 50 AS zone", "id AS n"), f"bucketed.{name}", f"{tmp_dir}/{name}", bucket_by=["zone"], buckets=4)
    assert len([f for f in os.listdir(f"{tmp_dir}/trips") if f.endswith(".parquet")]) == 4
    left, right = spark.table("bucketed.trips").hint("merge"), spark.table("bucketed.zones").groupBy("zone").count()
    joined = left.join(right, "zone")
    assert joined.count() == 500
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
