"""Ad hoc SQL over the lake: register every zone's tables in the catalog and query them.

Raw tables are external tables over the landed files; the cleansed, analytics
and warehouse tables are the jobs' outputs. Users then query any of them with
``spark.sql`` and named parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.lake import Lake
from tributary.plans import fixtures, trending, trips
from tributary.sources.catalog import ensure_database, query, register_table
from tributary.sources.files import read_table_file

RAW_TABLES = ("green_trips", "api_responses", "category_documents", "video_stats")

# A question across zones: per region, trending lines landed, lines in the
# analytics table and the share of green trips paid by card, side by side.
REGION_OVERVIEW_SQL = """
WITH landed AS (
  SELECT region, count(*) AS raw_lines FROM {raw}.video_stats GROUP BY region
), joined AS (
  SELECT region, count(*) AS analytics_lines, count(DISTINCT video_id) AS videos
  FROM {analytics}.trending GROUP BY region
)
SELECT l.region, l.raw_lines, coalesce(j.analytics_lines, 0) AS analytics_lines,
       coalesce(j.videos, 0) AS videos,
       (SELECT sum(total_fare_amount) FROM {warehouse}.green WHERE payment_type = :card)
         AS card_fare_total
FROM landed l LEFT JOIN joined j ON l.region = j.region
"""


def register_lake(spark: SparkSession, folder: str, lake: Lake) -> None:
    """Register raw tables over the landed files, then build and register the other zones."""
    ensure_database(spark, lake.raw_db, lake.path("_catalog", lake.raw_db))
    for name in RAW_TABLES:
        register_table(spark, f"{folder.rstrip('/')}/{name}.parquet", "parquet", lake.raw_db, name)
    trips.fare_report(spark, f"{folder.rstrip('/')}/green_trips.parquet", lake)
    ensure_database(spark, lake.cleansed_db, lake.path("_catalog", lake.cleansed_db))
    register_table(spark, lake.path("data", "transformed", "green"), "parquet", lake.cleansed_db, "trips")
    cats = trending.publish(spark, trending.cleanse_categories(read_table_file(spark, folder, "category_documents")),
                            lake, lake.cleansed_db, "categories", lake.path("cleansed", "categories"))
    resp = fixtures.responses(spark, folder)
    trending.publish(spark, fixtures.latest_fixtures(resp), lake, lake.cleansed_db, "fixtures", lake.path("cleansed", "fixtures"))
    trending.publish(spark, fixtures.export_fixtures(spark, resp, lake), lake, lake.analytics_db, "latest_fixture_responses",
                     lake.path("analytics", "latest_fixture_responses"))
    videos = trending.publish_videos(
        spark, trending.cleanse_videos(read_table_file(spark, folder, "video_stats")), lake)
    trending.trending_analytics_table(spark, videos, cats, lake)


def lake_ad_hoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Register the lake's zones and answer one ad hoc question across them."""
    lake = Lake.for_run(spark, "lake-ad-hoc-sql")
    register_lake(spark, folder, lake)
    sql = REGION_OVERVIEW_SQL.format(raw=lake.raw_db, analytics=lake.analytics_db,
                                     warehouse=lake.warehouse_db)
    return query(spark, sql, {"card": 1})


def lake_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every table registered for the lake, zone by zone, to see what each stage kept."""
    lake = Lake.for_run(spark, "lake-zone-counts")
    register_lake(spark, folder, lake)
    raw, cleansed, analytics = lake.raw_db, lake.cleansed_db, lake.analytics_db
    tables = {
        ("trips", "raw"): f"{raw}.green WHERE startswith(source_file, '{trips.GREEN_PREFIX}')",
        ("trips", "transformed"): f"{cleansed}.trips",
        ("trips", "aggregated"): f"{lake.warehouse_db}.green",
        ("categories", "raw"): f"{raw}.category_documents",
        ("categories", "cleansed"): f"{cleansed}.categories",
        ("videos", "raw"): f"{raw}.video_stats",
        ("videos", "cleansed"): f"{cleansed}.videos",
        ("videos", "analytics"): f"{analytics}.trending",
        ("fixtures", "raw"): f"{raw}.api_responses",
        ("fixtures", "results"): f"{analytics}.latest_fixture_responses",
    }
    return query(spark, " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, '{zone}' AS zone, count(*) AS row_count FROM {table}"
        for (dataset, zone), table in tables.items()))
