"""Trip reports that name the zones trips start and end in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.lake import Lake
from tributary.operators.analytics import join_dimension, top_ranked
from tributary.plans.trending import publish
from tributary.plans.trips import distinct_lines, num, pickup, raw_trips, transform
from tributary.sources.files import read_table_file


def name_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``trips`` with the borough and zone of both ends; unknown locations keep their row."""
    for end, location in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        named = zones.select(F.col("location_id").alias(location), F.col("borough").alias(f"{end}_borough"),
                             F.col("zone").alias(f"{end}_zone"))
        trips = join_dimension(trips, named, [location], "left")
    return trips


def trip_zone_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Typed green trips with the names of their zones, published as the trips analytics table."""
    lake = Lake.for_run(spark, "trip-zone-analytics")
    typed = transform(raw_trips(spark, folder), lake.path("data", "transformed", "green"))
    named = name_zones(typed, read_table_file(spark, folder, "taxi_zones")).select(
        *typed.columns, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
    return publish(spark, named, lake, lake.analytics_db, "trips", lake.path("analytics", "trips"))


def trip_zone_pairs_by_hour(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k busiest pickup and dropoff pairs of each hour of the day, by name, ties at the cut kept."""
    pair = ["pulocationid", "dolocationid"]
    lines = distinct_lines(raw_trips(spark, folder), hour=F.hour(pickup()).cast("int"), **{c: num(c) for c in pair})
    counts = lines.dropna(subset=["hour", *pair]).groupBy("hour", *pair).agg(F.count(F.lit(1)).alias("trips"))
    return name_zones(top_ranked(counts, ["hour"], "trips", k, item=pair), read_table_file(spark, folder, "taxi_zones")).select(
        "hour", *pair, "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", "trips", "rank")
