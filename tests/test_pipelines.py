"""End-to-end pipelines over files the tests write: trending from landed CSV and JSON
files, fixtures from a fake API, the trip pipeline rerun on unchanged input."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tributary.lake import Lake
from tributary.plans import fixtures, trending, trips
from tributary.sinks.files import load_table
from tributary.sources.catalog import ensure_database, ensure_table


def test_trending_run_over_landed_files(spark, tmp_dir):
    raw = f"{tmp_dir}/raw_statistics"
    # Made-up trending rows: a title with a comma, quotes and a line break,
    # a category missing from its region's list, a region outside the kept ones.
    rows = {
        "ca": [("v1", "2024-01-01", 'A "quoted", title\nsecond line', "ch", 1, "2023-12-31T10:00:00.000Z", "[none]",
                10, 1, 0, 0, False, False, False, "d", 1), ],
        "us": [("v2", "2024-01-02", "Plain", "ch", 2, "2024-01-01T00:00:00.000Z", '"a"|"b"',
                20, 2, 0, 0, False, False, False, "d", 1),
               ("v3", "2024-01-02", "Lost", "ch", 99, "2024-01-01T00:00:00.000Z", "[none]",
                5, 1, 0, 0, False, False, False, "d", 2)],
        "de": [("v4", "2024-01-02", "Elsewhere", "ch", 1, "2024-01-01T00:00:00.000Z", "[none]",
                5, 1, 0, 0, False, False, False, "d", 1)],
    }
    cols = ["video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags",
            "views", "likes", "dislikes", "comment_count", "comments_disabled", "ratings_disabled",
            "video_error_or_removed", "description", "line_number"]
    for region, data in rows.items():
        os.makedirs(f"{raw}/region={region}")
        pd.DataFrame(data, columns=cols).to_csv(f"{raw}/region={region}/{region.upper()}videos.csv", index=False)
    cats = f"{tmp_dir}/categories"
    os.makedirs(cats)
    for region in ["CA", "US", "DE"]:
        with open(f"{cats}/{region}_category_id.json", "w") as fh:
            json.dump({"kind": "list", "etag": "e", "items": [
                {"kind": "c", "etag": "x", "id": "1", "snippet": {"title": "Film", "assignable": True, "channelId": "c"}},
                {"kind": "c", "etag": "y", "id": "2", "snippet": {"title": "Cars", "assignable": False, "channelId": "c"}},
            ]}, fh, indent=2)
    lake = Lake(root=f"{tmp_dir}/lake", cleansed_db="cleansed_t", analytics_db="analytics_t")
    out = trending.run(spark, raw, cats, lake)
    got = sorted((r.region, r.video_id, r.title, r.snippet_title) for r in out.collect())
    assert got == [("ca", "v1", 'A "quoted", title\nsecond line', "Film"), ("us", "v2", "Plain", "Cars")]
    assert spark.table("analytics_t.trending").count() == 2


def test_fixtures_run_fetches_keeps_raw_and_exports(spark, tmp_dir):
    def transport(url, headers, params, timeout):
        # A made-up API answering with two fixtures, the second without a date.
        body = {"response": [
            {"fixture": {"id": 2, "date": None}, "league": {"id": int(params["league"])}, "goals": {"home": "1"}},
            {"fixture": {"id": 1, "date": "2010-06-11"}, "league": {"id": int(params["league"])},
             "goals": {"home": 0}, "broadcast": ["x"]},
        ]}
        return 200, json.dumps(body)

    requests = spark.createDataFrame([(1, 2010)], "league bigint, season bigint")
    lake = Lake(root=f"{tmp_dir}/lake")
    out = fixtures.run(spark, requests, "https://api.invalid", lake, transport=transport)
    got = sorted((r["position"], r["index"], r["fixture_id"], r["goals_home"], r["broadcast"]) for r in out.collect())
    assert got == [(1, 1, 1, 0, '["x"]'), (2, 0, 2, 1, None)]
    assert spark.read.parquet(lake.path("raw", "fixture_responses")).count() == 1
    (csv_dir,) = [d for d, _, files in os.walk(lake.path("results", "fixtures"))
                  if any(f.endswith(".csv") for f in files)]
    (name,) = [f for f in os.listdir(csv_dir) if f.endswith(".csv")]
    header = open(os.path.join(csv_dir, name)).readline().rstrip("\n")
    assert header.startswith(',position,fixture_id') or header.startswith('"",position')


def test_fare_report_rerun_leaves_the_warehouse_unchanged(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lake = Lake(root=f"{tmp_dir}/lake", raw_db="raw_rerun", warehouse_db="wh_rerun")
    first = sorted(map(tuple, trips.fare_report(spark, f"{folder}/green_trips.parquet", lake).collect()), key=str)
    second = sorted(map(tuple, trips.fare_report(spark, f"{folder}/green_trips.parquet", lake).collect()), key=str)
    assert first == second and len(first) > 0
    empty = spark.createDataFrame([], spark.read.parquet(f"{folder}/green_trips.parquet").schema)
    empty.write.parquet(f"{tmp_dir}/no_green")
    assert trips.fare_report(spark, f"{tmp_dir}/no_green", lake) is None
    assert spark.table("wh_rerun.green").count() == len(first)


def test_state_history_merged_day_by_day_equals_one_pass(spark, data_dir, tmp_dir):
    from pyspark.sql import functions as F

    from tributary.sources.catalog import ensure_database

    folder = os.path.join(data_dir, "sf0.01")
    resp = fixtures.responses(spark, folder)
    days = sorted(r.d for r in resp.select(F.to_date("requested_at").alias("d")).distinct().collect())
    ensure_database(spark, "history_days")
    table, lake = "history_days.snapshots", Lake(root=tmp_dir)
    days = [days[:-6], *([d] for d in days[-6:])]
    for i, day in enumerate([*days, days[-1]]):
        todays = resp.where(F.to_date("requested_at").isin(day))
        if i == 3:  # a run that stopped before the history was written
            fixtures.append_snapshots(spark, todays, table, lake.path("raw", "fixture_snapshots"))
        history = fixtures.update_state_history(spark, todays, lake, table)
    whole = sorted(map(tuple, fixtures.state_history(resp).collect()), key=str)
    assert sorted(map(tuple, history.collect()), key=str) == whole
    assert spark.table(table).count() == fixtures.snapshot_rows(resp).count()


def test_fare_aggregate_refuses_missing_arguments(spark):

    with pytest.raises(SystemExit):
        trips.fare_aggregate_job(spark, ["in", "out", "run", "task"])


def test_load_table_is_positional_and_checks_width(spark, tmp_dir):
    ensure_database(spark, "load_check", os.path.join(tmp_dir, "db"))
    ensure_table(spark, "load_check.totals", "a bigint, b double", os.path.join(tmp_dir, "totals"))
    prefix = os.path.join(tmp_dir, "in")
    # Source names differ from the table's; the load goes by position and casts.
    spark.createDataFrame([(1, 2), (3, None)], "x int, y int").write.parquet(os.path.join(prefix, "part"))
    load_table(spark, prefix, "load_check.totals")
    load_table(spark, prefix, "load_check.totals")
    assert spark.table("load_check.totals").count() == 4
    load_table(spark, prefix, "load_check.totals", mode="overwrite")
    rows = sorted(spark.table("load_check.totals").collect(), key=lambda r: r.a)
    assert [(r.a, r.b) for r in rows] == [(1, 2.0), (3, None)]
    wide = os.path.join(tmp_dir, "wide")
    spark.createDataFrame([(1, 2, 3)], "x int, y int, z int").write.parquet(wide)
    with pytest.raises(ValueError):
        load_table(spark, wide, "load_check.totals")


def test_fixture_merge_can_be_repeated_after_a_stop(spark, data_dir, tmp_dir, monkeypatch):
    resp = fixtures.responses(spark, os.path.join(data_dir, "sf0.001"))
    middle = resp.selectExpr("percentile_approx(requested_at, 0.5)").first()[0]
    early, late = resp.where(F.col("requested_at") <= middle), resp.where(F.col("requested_at") > middle)
    lake = Lake(root=f"{tmp_dir}/lake", raw_db="raw_repeat")
    fixtures.ensure_database(spark, lake.raw_db, lake.path("_catalog", lake.raw_db))
    merge = lambda part: fixtures.upsert_fixtures(spark, part, lake, lake.path("fixtures"), "raw_repeat.snapshots")
    merge(early)
    with monkeypatch.context() as broken:
        broken.setattr(fixtures, "append_snapshots", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge(late)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(fixtures.latest_view(merge(late))) == rows(fixtures.latest_fixtures(resp))
    assert spark.table("raw_repeat.snapshots").count() == fixtures.snapshot_rows(resp).count()


def test_zone_counts_are_those_of_the_jobs(spark, data_dir):
    from tributary.plans import lake_sql

    folder = os.path.join(data_dir, "sf0.001")
    got = {(r["dataset"], r["zone"]): r["row_count"] for r in lake_sql.lake_zone_counts(spark, folder).collect()}
    assert len(got) == 10
    assert got["trips", "raw"] == got["trips", "transformed"] == trips.green_rows(trips.raw_trips(spark, folder)).count()
    assert got["fixtures", "raw"] == fixtures.responses(spark, folder).count()
    assert got["fixtures", "results"] == fixtures.fixtures_export(spark, folder).count()
    assert got["videos", "cleansed"] >= got["videos", "analytics"] > 0 and got["categories", "cleansed"] > 0


def test_whole_fares_are_doubles_too(spark, tmp_dir):
    row = {c: None for c in trips.TRIP_FIELDS} | {"source_file": f"{trips.GREEN_PREFIX}x.csv", "line_number": 1, "fare_amount": "7"}
    schema = ", ".join(f"{c} {'bigint' if c == 'line_number' else 'string'}" for c in row)
    spark.createDataFrame([tuple(row.values())], schema).write.parquet(f"{tmp_dir}/green_trips.parquet")
    assert dict(trips.trip_mixed_type_resolve(spark, tmp_dir).dtypes)["fare_amount"] == "double"
