"""The demand forecast against last week's counts, and team ratings against a plain replay."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tributary.plans import fixtures, trips


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_forecast_beats_last_week_and_counts_every_trip(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    got = trips.trip_demand_forecast(spark, folder).toPandas()
    lines = trips.distinct_lines(trips.raw_trips(spark, folder), place=trips.num("pulocationid"), t=trips.pickup())
    raw = lines.select("place", "t").toPandas().dropna()
    start = raw["t"].max().normalize() - pd.Timedelta(days=6)
    counts = raw.groupby(["place", raw["t"].dt.floor("h")]).size()
    want = lambda shift: [counts.get((p, h - pd.Timedelta(days=shift)), 0) for p, h in zip(got["pulocationid"], got["hour_start"])]
    assert set(got["pulocationid"]) == set(raw.loc[raw["t"] < start, "place"])
    assert (got.groupby("pulocationid")["hour_start"].agg(["min", "max", "nunique"]).drop_duplicates().values.tolist()
            == [[start, start + pd.Timedelta(hours=167), 168]])
    assert got["actual_trips"].tolist() == want(0)
    assert got["forecast_trips"].between(0, 1e9).all()
    error = lambda forecast: ((forecast - got["actual_trips"]) ** 2).sum()
    assert error(got["forecast_trips"]) <= error(pd.Series(want(7)))


def test_forecast_of_no_trips_is_empty(spark, data_dir, tmp_dir):
    trips.raw_trips(spark, os.path.join(data_dir, "sf0.001")).where(F.lit(False)).write.parquet(f"{tmp_dir}/green_trips.parquet")
    assert trips.trip_demand_forecast(spark, tmp_dir).count() == 0


def test_ratings_follow_fixtures_in_order(spark):
    played = [(1, 20, 2, 10, 11, 0.5), (1, 10, 5, 10, 11, 1.0), (1, 20, 1, 12, 10, 0.0), (2, 5, 9, 10, 13, 0.0)]
    rating, peak = {}, {}
    for league, _, _, home, away, result in sorted(played):
        h, a = rating.get((league, home), 1500), rating.get((league, away), 1500)
        gain = 20 * (result - 1 / (1 + 10 ** ((a - h) / 400)))
        for team, value in ((home, h + gain), (away, a - gain)):
            rating[league, team] = value
            peak[league, team] = max(peak.get((league, team), value), value)
    schema = "league_id long, kickoff long, fixture_id long, home long, away long, result double"
    rows = fixtures.team_ratings(spark.createDataFrame(played, schema)).collect()
    assert {(r.league_id, r.team_id): (r.rating, r.peak_rating) for r in rows} == {
        k: (pytest.approx(v), pytest.approx(peak[k])) for k, v in rating.items()}
    assert sum(r.played for r in rows) == 2 * len(played)


def test_ratings_average_the_start(spark, data_dir):
    rows = fixtures.fixture_team_ratings(spark, os.path.join(data_dir, "sf0.001")).groupBy("league_id").agg(F.avg("rating").alias("mean")).collect()
    assert rows and all(r["mean"] == pytest.approx(1500) for r in rows)
