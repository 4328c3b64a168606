"""Physical plans: filters reach the scan, columns are pruned, shuffles are few."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tributary.plans import fixtures, trending, trips


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_reports_push_the_green_filter_and_prune_columns(spark, data_dir):
    p = plan(trips.trip_daily_fare_totals(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(source_file), StringStartsWith(source_file,data/raw/green/)]" in p
    read = p[p.index("ReadSchema: "):].split("\n")[0]
    assert "fare_amount" in read and "trip_distance" not in read and "ehail_fee" not in read


def test_fare_totals_read_four_columns_with_one_exchange(spark, tmp_dir):
    typed = spark.createDataFrame(
        [(1, 1, 1, 7.0, "x")] * 3, "pulocationid bigint, trip_type bigint, payment_type bigint, "
                                   "fare_amount double, store_and_fwd_flag string")
    typed.write.parquet(f"{tmp_dir}/typed")
    p = plan(trips.fare_totals(spark.read.parquet(f"{tmp_dir}/typed")))
    assert p.count("Exchange hashpartitioning") == 1
    assert "store_and_fwd_flag" not in p


def test_region_layout_prunes_partitions(spark, tmp_dir):
    for region in ["ca", "de", "us"]:
        os.makedirs(f"{tmp_dir}/region={region}")
        pd.DataFrame({"video_id": ["v"], "views": ["1"]}).to_csv(
            f"{tmp_dir}/region={region}/x.csv", index=False)
    df = trending.read_regional_csv(spark, tmp_dir, ["ca", "us"])
    assert "PartitionFilters: [region" in plan(df) and "IN (ca,us)" in plan(df)
    assert sorted(r.region for r in df.collect()) == ["ca", "us"]


def test_category_join_is_broadcast(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    videos = trending.cleanse_videos(trending.video_rows(spark, folder))
    cats = trending.cleanse_categories(spark.read.parquet(f"{folder}/category_documents.parquet"))
    assert "BroadcastHashJoin" in plan(trending.join_categories(videos, cats))


@pytest.mark.parametrize("job", [trips.trip_peak_concurrency, trips.trip_od_matrix,
                                 trending.video_tag_counts, trending.video_rank_changes,
                                 fixtures.fixture_state_history, fixtures.fixture_team_form])
def test_no_python_in_the_plan(spark, data_dir, job):
    p = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_collapsing_copies_is_a_hash_aggregate(spark, data_dir):
    p = plan(trips.trip_location_stats(spark, os.path.join(data_dir, "sf0.001")))
    assert "SortAggregate" not in p
