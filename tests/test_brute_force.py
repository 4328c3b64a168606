"""Jobs without reference SQL, checked against plain-Python versions of their rules."""

import datetime
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tributary.lake import Lake
from tributary.plans import trending, trips
from tributary.sources.api import fetch_json


def doc(items):
    return json.dumps({"kind": "list", "etag": "e", "items": items}, indent=2)


def item(i, title, flag=True, snippet=True):
    out = {"kind": "cat", "etag": f"e{i}", "id": str(i)}
    if snippet:
        out["snippet"] = {"title": title, "assignable": flag, "channelId": "c"}
    return out


def nulls_first(row):
    return tuple((x is not None, str(x)) for x in row)


def brute_history(deliveries):
    """deliveries: (region, landed_at, {id: (title, flag)}) in any order."""
    out = []
    by_region = {}
    for region, landed, items in deliveries:
        by_region.setdefault(region, []).append((landed, items))
    for region, ds in by_region.items():
        ds.sort()
        current = {}
        for landed, items in ds:
            for cid in list(current):
                if cid not in items:
                    current.pop(cid)["valid_to"] = landed
            for cid, state in items.items():
                version = current.get(cid)
                if version is not None and (version["title"], version["flag"]) == state:
                    continue
                if version is not None:
                    version["valid_to"] = landed
                current[cid] = {"region": region, "id": cid, "title": state[0], "flag": state[1],
                                "valid_from": landed, "valid_to": None}
                out.append(current[cid])
    return sorted(((v["region"], v["id"], v["title"], v["flag"], v["valid_from"], v["valid_to"]) for v in out),
                  key=nulls_first)


def test_category_history_matches_brute_force(spark):
    t = [datetime.datetime(2024, 1, d) for d in range(1, 6)]
    # Deliveries made up for the test: a title change, an omitted and re-listed id,
    # a dropped snippet, a flag flip and an unchanged replay.
    rows = [
        ("raw/US_category_id.json", t[0], doc([item(1, "Film"), item(2, "Cars")])),
        ("raw/US_category_id.json", t[1], doc([item(1, "Film & Animation"), item(2, "Cars")])),
        ("raw/US_category_id.json", t[2], doc([item(1, "Film & Animation")])),
        ("raw/US_category_id.json", t[3], doc([item(1, "Film & Animation", snippet=False), item(2, "Cars")])),
        ("raw/US_category_id.json", t[4], doc([item(1, None, None), item(2, "Cars", False)])),
        ("raw/CA_category_id.json", t[0], doc([item(1, "Film")])),
        ("raw/CA_category_id.json", t[2], doc([item(1, "Film")])),
        ("raw/BR_category_id.json", t[1], doc([])),
    ]
    docs = spark.createDataFrame(rows, "file_name string, landed_at timestamp, document string")
    got = sorted(((r.region, r.id, r.snippet_title, r.snippet_assignable, r.valid_from, r.valid_to)
                  for r in trending.category_history(docs).collect()), key=nulls_first)
    deliveries = []
    for name, landed, text in rows:
        items = {}
        for it in json.loads(text)["items"]:
            snip = it.get("snippet") or {}
            items[it["id"]] = (snip.get("title"), snip.get("assignable"))
        deliveries.append((name.split("/")[-1][:2].lower(), landed, items))
    assert got == brute_history(deliveries)
    current = trending.category_history(docs).where("is_current").count()
    assert current == sum(1 for r in got if r[5] is None)


def test_category_history_on_landed_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/category_documents.parquet")
    got = sorted(((r.region, r.id, r.snippet_title, r.snippet_assignable, r.valid_from, r.valid_to)
                  for r in trending.category_history(docs).collect()), key=nulls_first)
    deliveries = []
    for r in docs.collect():
        items = {}
        for it in json.loads(r.document)["items"]:
            snip = it.get("snippet") or {}
            items[it["id"]] = (snip.get("title"), snip.get("assignable"))
        deliveries.append((r.file_name.split("/")[-1][:2].lower(), r.landed_at, items))
    assert got == brute_history(deliveries)


def test_distinct_approx_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r.region, r.month): r.approx_videos for r in trending.video_distinct_approx(spark, folder).collect()}
    videos = pd.read_parquet(f"{folder}/video_stats.parquet")
    exact = videos.assign(month=videos.trending_date.str[:7]).groupby(["region", "month"]).video_id.nunique()
    assert set(got) == set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_fare_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.pulocationid: r for r in trips.trip_fare_quantiles_approx(spark, folder).collect()}
    lines = (trips.distinct_lines(trips.raw_trips(spark, folder), pulocationid=trips.num("pulocationid"),
                                  fare=trips.num("fare_amount"))
             .where("fare IS NOT NULL").toPandas())
    for loc, group in lines.groupby("pulocationid", dropna=False):
        key = None if pd.isna(loc) else int(loc)
        fares = sorted(group.fare)
        n = len(fares)
        row = got[key]
        assert row.trips == n
        for p, value in [(0.5, row.p50_fare), (0.9, row.p90_fare), (0.99, row.p99_fare)]:
            ranks = [i + 1 for i, f in enumerate(fares) if f == value]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_fetch_retries_transport_failures_and_records_status(spark):
    calls = {}

    def transport(url, headers, params, timeout):
        # Responses made up for the test: league 1 fails once, league 2 is refused.
        key = params["league"]
        calls[key] = calls.get(key, 0) + 1
        if key == "1" and calls[key] == 1:
            raise TimeoutError("timed out")
        if key == "2":
            return 429, '{"message": "too many requests"}'
        return 200, '{"response": []}'

    requests = spark.createDataFrame([(1, 2024), (2, 2024)], "league bigint, season bigint")
    got = sorted((r.league, r.attempt, r.http_status, r.error)
                 for r in fetch_json(requests, "https://api.invalid", ["league", "season"],
                                     transport=transport, retry_wait=0, concurrency=1).collect())
    assert got == [(1, 1, None, "TimeoutError"), (1, 2, 200, None), (2, 1, 429, None)]
    with pytest.raises(Exception, match="HTTP 429"):
        fetch_json(requests.where("league = 2"), "https://api.invalid", ["league", "season"],
                   transport=transport, retry_wait=0, fail_on_status=True).collect()


def test_latest_stats_merged_file_by_file_equals_one_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = trending.video_lines(spark, folder, ["region", "video_id", "trending_date",
                                                *trending.LATEST_FIGURES])
    files = [r.source_file for r in rows.select("source_file").distinct().collect()]
    state = None
    for name in files + files[:2]:
        part = trending.latest_stats_parts(rows.where(F.col("source_file") == name))
        state = trending.merge_latest_stats(state.union(part) if state else part)
        state = spark.createDataFrame(state.collect(), state.schema)
    merged = sorted(tuple(r) for r in trending.latest_stats_view(state).collect())
    batch = sorted(tuple(r) for r in trending.video_latest_stats(spark, folder).collect())
    assert merged == batch


def test_category_history_merged_delivery_by_delivery(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/category_documents.parquet")
    order = [r.landed_at for r in docs.select("landed_at").orderBy("landed_at").collect()]
    order = [order[:-4], *([t] for t in order[-4:])]
    lake = Lake(root=tmp_dir)
    for landed in [*order, order[-1], order[1]]:
        history = trending.update_category_history(spark, docs.where(F.col("landed_at").isin(landed)), lake)
    whole = sorted(map(tuple, trending.category_history(docs).collect()), key=nulls_first)
    assert sorted(map(tuple, history.collect()), key=nulls_first) == whole


def test_peak_concurrency_carries_long_trips_over_quiet_days(spark, tmp_dir):
    trips_made_up = [("2024-01-01 23:00:00", "2024-01-04 00:00:00"), ("2024-01-01 23:30:00", "2024-01-02 00:00:00"),
                     ("2024-01-03 05:00:00", "2024-01-03 06:00:00"), ("2024-01-03 06:00:00", "2024-01-03 07:00:00")]
    rows = [("data/raw/green/a.csv", i, "1", start, end) for i, (start, end) in enumerate(trips_made_up)]
    names = "source_file string, line_number long, pulocationid string, lpep_pickup_datetime string, lpep_dropoff_datetime string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_dir}/green_trips.parquet")
    got = [(str(r.day), r.peak_trips, str(r.peak_at)) for r in trips.trip_peak_concurrency(spark, tmp_dir).orderBy("day").collect()]
    assert got == [("2024-01-01", 2, "2024-01-01 23:30:00"), ("2024-01-02", 1, "2024-01-02 00:00:00"),
                   ("2024-01-03", 2, "2024-01-03 05:00:00")]
