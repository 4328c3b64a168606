"""Trending videos: category documents and regional video statistics to the analytics table.

Category documents arrive one JSON file per region (``XX_category_id.json``);
a later delivery of the same file replaces the earlier one. Video statistics
arrive as regional CSV files, one row per video and trending day. Cleansing
flattens the documents and types the video rows; the analytics table joins
each video row to its region's category. The remaining jobs are reports over
the video rows.

Categories are a few hundred rows per delivery, so joins against them
broadcast after a size check; every report over the video rows aggregates
before it ranks or windows, so no window ever spans more than one video's
days or one region's aggregated keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.parse import WHOLE_NUMBER, iso_date, trimmed, utc_instant
from tributary.functions.tags import tag_array
from tributary.lake import Lake
from tributary.session import cut_lineage
from tributary.operators.analytics import drop_copies, join_dimension, rank_desc, summarize, top_ranked
from tributary.operators.nested import flatten, unwrap
from tributary.sinks.batches import add_batch, read_latest
from tributary.sinks.files import write_parquet, write_table
from tributary.sources.catalog import crawl_schema, ensure_database, register_table, schema_from_crawl
from tributary.sources.files import (
    files_exist, read_json_documents, read_matching, read_parquet, read_partitioned, read_table_file,
)

# The schema of one category document, in source order.
CATEGORY_DOCUMENT_SCHEMA = (
    "kind string, etag string, items array<struct<kind string, etag string, id string, "
    "snippet struct<title string, assignable boolean, channelId string>>>"
)
CATEGORY_COLUMNS = ["region", "kind", "etag", "id", "snippet_title", "snippet_assignable",
                    "snippet_channelId"]
# Regions the cleansed video table keeps.
KEPT_REGIONS = ("ca", "gb", "us")
LINE_KEY = ["source_file", "line_number"]
VIDEO_COLUMNS = ["video_id", "trending_date", "title", "channel_title", "category_id",
                 "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
                 "comments_disabled", "ratings_disabled", "video_error_or_removed",
                 "description", "region"]
CATEGORY_FILE = r"([A-Za-z]{2})_category_id\.json$"


def region_of_category_file(file_name: Column | str) -> Column:
    """The lower-cased two letters before ``_category_id.json``."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.lower(F.regexp_extract(col, CATEGORY_FILE, 1))


# ---------------------------------------------------------------- categories

def latest_deliveries(docs: DataFrame) -> DataFrame:
    """One row per file name: the delivery with the latest ``landed_at``."""
    return (docs.groupBy("file_name")
            .agg(F.max_by(F.struct("landed_at", "document"), F.col("landed_at")).alias("d"))
            .select("file_name", "d.landed_at", "d.document"))


def flatten_categories(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per item of each category document, envelope fields dropped.

    ``docs`` holds ``file_name`` and the document as JSON text in ``document``.
    A missing snippet gives NULL snippet fields; an empty ``items`` no rows.
    """
    parsed = docs.select("file_name", *keep,
                         F.from_json("document", CATEGORY_DOCUMENT_SCHEMA).alias("doc"))
    items = unwrap(parsed.select("file_name", *keep, F.col("doc.items").alias("items")),
                   "items", keep=["file_name", *keep], index="position", record="item")
    flat = flatten(items.select("file_name", *keep, "position", "item"), sep="_", columns=["item"])
    return flat.select(region_of_category_file("file_name").alias("region"), *keep, "position",
                       *[F.col(f"item_{c}").alias(c) for c in CATEGORY_COLUMNS[1:]])


def cleanse_categories(docs: DataFrame) -> DataFrame:
    """The cleansed category rows: the latest delivery of each file, flattened."""
    return flatten_categories(latest_deliveries(docs)).select(*CATEGORY_COLUMNS)


def category_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each region's latest category document and publish the cleansed table."""
    lake = Lake.for_run(spark, "category-cleanse")
    cats = cleanse_categories(read_table_file(spark, folder, "category_documents"))
    return publish(spark, cats, lake, lake.cleansed_db, "categories", lake.path("cleansed", "categories"))


def publish(spark: SparkSession, df: DataFrame, lake: Lake, database: str, table: str,
            path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write Parquet and register its catalog table in one step; return the table."""
    ensure_database(spark, database, lake.path("_catalog", database))
    name = f"{database}.{table}"
    write_table(df, name, path, partition_by=partition_by)
    return spark.table(name)


def category_ids(categories: DataFrame) -> DataFrame:
    """Cleansed categories with ``category_id``: the id read as a whole number, else NULL."""
    return categories.withColumn(
        "category_id", F.when(F.col("id").rlike(WHOLE_NUMBER), F.col("id").try_cast("bigint")))


# ---------------------------------------------------------------- videos

def type_videos(rows: DataFrame) -> DataFrame:
    """Video rows with trending_date as a date and publish_time as a UTC timestamp."""
    typed = {"trending_date": iso_date("trending_date").alias("trending_date"),
             "publish_time": utc_instant("publish_time").alias("publish_time")}
    return rows.select(*[typed.get(c, F.col(c)) for c in VIDEO_COLUMNS])


def cleanse_videos(rows: DataFrame, regions: Sequence[str] = KEPT_REGIONS) -> DataFrame:
    """Rows of the kept regions, typed; every other column unchanged, copies kept."""
    return type_videos(rows.where(F.col("region").isin(*regions)))


#: Texts of videos can hold quotes and line breaks, and keep their white space.
VIDEO_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_regional_csv(spark: SparkSession, root: str, regions: Sequence[str]) -> DataFrame:
    """The ``region=xx`` CSV layout, opening only the kept regions' folders."""
    return read_partitioned(spark, root, "csv", where=F.col("region").isin(*regions), **VIDEO_CSV_OPTIONS)


def register_raw_videos(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """Crawl the ``region=xx`` CSV layout and register it as table ``videos`` of the raw database.

    Returns the crawl. The table is partitioned by region, so a query for one
    region opens only that region's files; a later run adds new regions.
    """
    crawl = crawl_schema(spark, root, "csv", multi_line=True)
    ensure_database(spark, lake.raw_db, lake.path("_catalog", lake.raw_db))
    register_table(spark, root, "csv", lake.raw_db, "videos", schema=schema_from_crawl(crawl),
                   options=VIDEO_CSV_OPTIONS, partitioned=True)
    return crawl


def publish_videos(spark: SparkSession, cleansed: DataFrame, lake: Lake) -> DataFrame:
    """Write cleansed videos partitioned by region and register the table with its partitions.

    Dynamic partition overwrite replaces only the regions present in ``cleansed``.
    """
    path = lake.path("cleansed", "videos")
    write_parquet(cleansed, path, mode="overwrite", partition_by=["region"])
    ensure_database(spark, lake.cleansed_db, lake.path("_catalog", lake.cleansed_db))
    name = f"{lake.cleansed_db}.videos"
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*VIDEO_COLUMNS)


def video_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trending rows of the kept regions, written partitioned by region."""
    lake = Lake.for_run(spark, "video-cleanse")
    rows = read_table_file(spark, folder, "video_stats")
    return publish_videos(spark, cleanse_videos(rows), lake)


# ---------------------------------------------------------------- analytics table

def join_categories(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Each cleansed video row with its region's category title and flag (inner join).

    A category id that is not a whole number, and a NULL category_id, match
    nothing; an id listed twice would repeat the row, as the join is plain.
    """
    dim = (category_ids(categories)
           .where(F.col("category_id").isNotNull())
           .select("region", "category_id", "snippet_title", "snippet_assignable"))
    return join_dimension(videos, dim, ["region", "category_id"]).select(
        *VIDEO_COLUMNS, "snippet_title", "snippet_assignable")


def trending_analytics_table(spark: SparkSession, videos: DataFrame, categories: DataFrame,
                             lake: Lake) -> DataFrame:
    """Publish the joined analytics table; returns it."""
    return publish(spark, join_categories(videos, categories), lake, lake.analytics_db,
                   "trending", lake.path("analytics", "trending"))


def trending_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse categories and videos, join them and publish the analytics table."""
    lake = Lake.for_run(spark, "trending-analytics")
    cats = cleanse_categories(read_table_file(spark, folder, "category_documents"))
    videos = cleanse_videos(read_table_file(spark, folder, "video_stats"))
    return trending_analytics_table(spark, videos, cats, lake)


def dashboard_summary(analytics: DataFrame) -> DataFrame:
    """Joined rows, distinct videos, views and likes per region and category id.

    Two ids sharing a title stay separate groups; the title is carried along.
    """
    return summarize(analytics, ["region", "category_id"], {
        "snippet_title": F.min("snippet_title"),
        "row_count": F.count(F.lit(1)),
        "videos": F.count_distinct("video_id"),
        "total_views": F.sum("views"),
        "total_likes": F.sum("likes"),
    })


def trending_dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's grouped measures over the analytics table."""
    return dashboard_summary(trending_analytics(spark, folder))


def delivery_time() -> Column:
    """When a landed file was delivered.

    A folder ``delivery=<microseconds since 1970>`` on its path says so, and its
    modification time where there is none.
    """
    stated = F.regexp_extract(F.col("_metadata.file_path"), r"/delivery=([0-9]+)/", 1).try_cast("bigint")
    return F.coalesce(F.timestamp_micros(stated), F.col("_metadata.file_modification_time"))


def read_category_files(spark: SparkSession, category_root: str) -> DataFrame:
    """Category documents landed as files, one multi-line JSON document each, read with a
    fixed schema; a file's name and delivery time stand for its delivery."""
    return (read_json_documents(spark, category_root, CATEGORY_DOCUMENT_SCHEMA,
                                recursiveFileLookup="true", pathGlobFilter="*_category_id.json")
            .select(F.col("_metadata.file_name").alias("file_name"),
                    delivery_time().alias("landed_at"),
                    F.to_json(F.struct("kind", "etag", "items")).alias("document")))


def cleanse_category_files(spark: SparkSession, category_root: str, lake: Lake) -> DataFrame:
    """Flatten the latest delivery of each landed category file and publish the table."""
    cats = cleanse_categories(read_category_files(spark, category_root))
    return publish(spark, cats, lake, lake.cleansed_db, "categories",
                   lake.path("cleansed", "categories"))


def cleanse_landed_videos(spark: SparkSession, raw_root: str, lake: Lake,
                          regions: Sequence[str] = KEPT_REGIONS) -> DataFrame:
    """Read the kept regions of the ``region=xx`` CSV layout, type and publish them."""
    raw = read_regional_csv(spark, raw_root, regions)
    typed = raw.select(*[F.col(c).try_cast(t).alias(c) if t else F.col(c)
                         for c, t in VIDEO_CSV_TYPES.items()])
    return publish_videos(spark, cleanse_videos(typed, regions), lake)


def run(spark: SparkSession, raw_root: str, category_root: str, lake: Lake,
        regions: Sequence[str] = KEPT_REGIONS) -> DataFrame:
    """The whole trending flow over landed files: ``region=xx`` CSVs and category JSON files."""
    cats = cleanse_category_files(spark, category_root, lake)
    videos = cleanse_landed_videos(spark, raw_root, lake, regions)
    return trending_analytics_table(spark, videos, cats, lake)


# Types of the landed video CSV columns (None: text kept as it is).
VIDEO_CSV_TYPES = {
    "video_id": None, "trending_date": None, "title": None, "channel_title": None,
    "category_id": "bigint", "publish_time": None, "tags": None, "views": "bigint",
    "likes": "bigint", "dislikes": "bigint", "comment_count": "bigint",
    "comments_disabled": "boolean", "ratings_disabled": "boolean",
    "video_error_or_removed": "boolean", "description": None, "region": None,
}


# ---------------------------------------------------------------- video reports

def video_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "video_stats")


def video_lines(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Video rows with copies of one line (same file and line number) collapsed."""
    cols = list(dict.fromkeys([*LINE_KEY, *columns]))
    return drop_copies(video_rows(spark, folder).select(*cols), LINE_KEY)


def video_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw trending rows with the number of copies each stands for."""
    rows = video_rows(spark, folder)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def video_distinct_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trending videos per region and month (HyperLogLog++ sketches)."""
    return (video_rows(spark, folder)
            .groupBy("region", F.substring("trending_date", 1, 7).alias("month"))
            .agg(F.approx_count_distinct("video_id", rsd).cast("double").alias("approx_videos")))


def _region_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (region, video_id, tag) over all rows."""
    rows = video_rows(spark, folder).select("region", "video_id", tag_array("tags").alias("tags"))
    return rows.select("region", "video_id", F.explode("tags").alias("tag")).distinct()


def video_tag_counts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k tags of each region carried by the most distinct videos, ties at the cut kept."""
    counts = _region_tags(spark, folder).groupBy("region", "tag").agg(
        F.count(F.lit(1)).alias("videos"))
    return top_ranked(counts, ["region"], "videos", k, item=["tag"])


def video_tag_pairs(spark: SparkSession, folder: str, k: int = 20, seed_tags: int = 64) -> DataFrame:
    """The k tag pairs of each region found together on the most distinct videos.

    A pair is on at most as many videos as its rarer tag. Pairs among each
    region's ``seed_tags`` most common tags give a floor: the region's k-th
    best pair count among them. Only tags on at least that many videos can be
    in a top-k pair, so pairs are formed only among those tags, per video.
    The result is exact.
    """
    # Read four times below, so materialised once in the shared checkpoint folder.
    vt = cut_lineage(_region_tags(spark, folder))
    tag_counts = vt.groupBy("region", "tag").agg(F.count(F.lit(1)).alias("tag_videos"))

    def pair_counts(tags: DataFrame) -> DataFrame:
        a = tags.select("region", "video_id", F.col("tag").alias("tag_a"))
        b = tags.select("region", "video_id", F.col("tag").alias("tag_b"))
        return (a.join(b, ["region", "video_id"]).where(F.col("tag_a") < F.col("tag_b"))
                .groupBy("region", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("videos")))

    # Any seeds give a valid floor, so ties at the cut are broken by name. Seeds are
    # seed_tags per region and the floor one row per region: both bounded by the
    # number of regions, so both are broadcast.
    by_count = Window.partitionBy("region").orderBy(F.desc("tag_videos"), "tag")
    seeds = (tag_counts.withColumn("nth", F.row_number().over(by_count)).where(F.col("nth") <= seed_tags))
    seed_pairs = pair_counts(vt.join(F.broadcast(seeds.select("region", "tag")), ["region", "tag"]))
    floor = (top_ranked(seed_pairs, ["region"], "videos", k, item=["tag_a", "tag_b"])
             .groupBy("region")  # with fewer than k seed pairs, any pair may be in the top k
             .agg(F.when(F.count(F.lit(1)) >= k, F.min("videos")).otherwise(1).alias("floor")))
    eligible = (tag_counts.join(F.broadcast(floor), "region", "left")
                .where(F.col("tag_videos") >= F.coalesce(F.col("floor"), F.lit(1)))
                .select("region", "tag"))
    pairs = pair_counts(vt.join(eligible, ["region", "tag"]))
    return top_ranked(pairs, ["region"], "videos", k, item=["tag_a", "tag_b"])


def _daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest views per (region, video, trending day), rows with views only."""
    return (video_rows(spark, folder).where(F.col("views").isNotNull())
            .groupBy("region", "video_id", iso_date("trending_date").alias("trending_date"))
            .agg(F.max("views").alias("views")))


def video_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily view rank per region and its change since the previous calendar day."""
    daily = _daily_views(spark, folder)
    ranked = rank_desc(daily, ["region", "trending_date"], "views")
    prev = ranked.select("region", "video_id",
                         F.date_add("trending_date", 1).alias("trending_date"),
                         F.col("rank").alias("prev_rank"))
    return (ranked.join(prev, ["region", "video_id", "trending_date"], "left")
            .select("region", "trending_date", "video_id", "views", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change")))


def video_view_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained by each video since its previous trending day in the region."""
    daily = _daily_views(spark, folder)
    w = Window.partitionBy("region", "video_id").orderBy("trending_date")
    with_prev = daily.select("*", F.lag("trending_date").over(w).alias("prev_date"),
                             F.lag("views").over(w).alias("prev_views"))
    days = F.datediff("trending_date", "prev_date")
    return (with_prev.where(F.col("prev_date").isNotNull())
            .select("region", "video_id", "trending_date", "prev_date", "views", "prev_views",
                    days.cast("int").alias("days_between"),
                    (F.col("views") - F.col("prev_views")).alias("views_gained"),
                    ((F.col("views") - F.col("prev_views")) / days).alias("views_per_day")))


def video_category_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of a region's distinct trending videos per day."""
    rows = video_rows(spark, folder).select(
        "region", iso_date("trending_date").alias("trending_date"), "category_id", "video_id")
    per_cat = (rows.distinct().groupBy("region", "trending_date", "category_id")
               .agg(F.count(F.lit(1)).alias("videos")))
    per_day = (rows.select("region", "trending_date", "video_id").distinct()
               .groupBy(F.col("region").alias("in_region"), F.col("trending_date").alias("on_day"))
               .agg(F.count(F.lit(1)).alias("day_videos")))
    same_day = F.col("region").eqNullSafe(F.col("in_region")) & F.col("trending_date").eqNullSafe(F.col("on_day"))
    return (per_cat.join(per_day, same_day)
            .select("region", "trending_date", "category_id", "videos",
                    (F.col("videos") / F.col("day_videos")).alias("share")))


def video_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly change in each category's share of a region's distinct trending videos.

    A week's counts also go to the week after it, as that week's previous ones,
    so the change needs no self-join.
    """
    seen = (video_rows(spark, folder).select("region", F.trunc(iso_date("trending_date"), "week").alias("week_start"), "category_id", "video_id")
            .where("week_start IS NOT NULL").distinct())

    def with_previous(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        both = counts.select(*keys, "week_start", F.col("n").alias(name), F.lit(0).cast("bigint").alias(f"prev_{name}")).union(
            counts.select(*keys, F.date_add("week_start", 7), F.lit(0).cast("bigint"), "n"))
        return both.groupBy(*keys, "week_start").agg(F.sum(name).alias(name), F.sum(f"prev_{name}").alias(f"prev_{name}"))

    count = F.count(F.lit(1)).alias("n")
    categories = with_previous(seen.groupBy("region", "week_start", "category_id").agg(count), ["region", "category_id"], "videos")
    regions = with_previous(seen.select("region", "week_start", "video_id").distinct().groupBy("region", "week_start").agg(count), ["region"], "total")
    share, previous = F.col("videos") / F.col("total"), F.expr("try_divide(prev_videos, prev_total)")
    return (categories.join(regions.where("total > 0"), ["region", "week_start"])
            .select("region", "week_start", "category_id", "videos", share.alias("share"), previous.alias("prev_share"),
                    (share - previous).alias("share_change")))


def video_cross_region(spark: SparkSession, folder: str) -> DataFrame:
    """Videos trending in two or more regions, with their first trending date and region."""
    per_region = (video_rows(spark, folder)
                  .groupBy("video_id", "region")
                  .agg(F.min(iso_date("trending_date")).alias("first_date")))
    return (per_region.groupBy("video_id")
            .agg(F.array_sort(F.collect_list("region")).alias("regions"),
                 F.min("first_date").alias("first_trending_date"),
                 F.min_by("region", F.struct(F.coalesce("first_date", F.lit("9999-12-31").cast("date")),
                                             F.col("region"))).alias("first_region"))
            .where(F.size("regions") >= 2)
            .select("video_id", "regions", F.size("regions").cast("int").alias("region_count"),
                    "first_trending_date", "first_region"))


def video_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and day: distinct videos, their views, and videos new to the list."""
    lines = video_lines(spark, folder, ["region", "video_id", "trending_date", "views"]).select(
        "region", "video_id", iso_date("trending_date").alias("trending_date"), "views")
    firsts = (lines.groupBy("region", "video_id").agg(F.min("trending_date").alias("trending_date"))
              .groupBy("region", "trending_date").agg(F.count(F.lit(1)).alias("new_videos")))
    days = (lines.groupBy("region", "trending_date")
            .agg(F.count_distinct("video_id").alias("videos"), F.sum("views").alias("total_views")))
    return (days.join(firsts, ["region", "trending_date"], "left")
            .select("region", "trending_date", "videos", "total_views",
                    F.coalesce("new_videos", F.lit(0)).cast("bigint").alias("new_videos")))


def video_days_to_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Days from publishing (UTC date) to first trending, per regional video."""
    rows = video_rows(spark, folder)
    readable = F.when(utc_instant("publish_time").isNotNull(), F.col("publish_time"))
    per_video = rows.groupBy("region", "video_id").agg(
        F.min(readable).alias("first_publish"),
        F.min(iso_date("trending_date")).alias("first_trending_date"))
    publish_date = iso_date(F.substring("first_publish", 1, 10))
    return per_video.select(
        "region", "video_id", publish_date.alias("publish_date"), "first_trending_date",
        F.datediff("first_trending_date", publish_date).cast("int").alias("days_to_trend"))


def video_publish_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct videos per region and UTC hour of (earliest) publishing, with shares."""
    rows = video_rows(spark, folder).where(utc_instant("publish_time").isNotNull())
    per_video = rows.groupBy("region", "video_id").agg(F.min("publish_time").alias("first"))
    per_hour = (per_video.groupBy("region", F.substring("first", 12, 2).cast("int").alias("hour"))
                .agg(F.count(F.lit(1)).alias("videos")))
    # At most 24 rows per region meet in this window.
    region = Window.partitionBy("region")
    return per_hour.select("region", "hour", "videos",
                           (F.col("videos") / F.sum("videos").over(region)).alias("share"))


LATEST_FIGURES = ["views", "likes", "dislikes", "comment_count", "title", "channel_title",
                  "category_id"]


def latest_stats_parts(lines: DataFrame) -> DataFrame:
    """Per (region, video_id): its latest line's figures, the ordering key of that line
    and the set of its trending dates. Parts of different files merge exactly."""
    figures = F.struct(*LATEST_FIGURES)
    order = F.struct("trending_date", "source_file", "line_number")
    return (lines.groupBy("region", "video_id")
            .agg(F.max_by(figures, order).alias("f"), F.max(order).alias("latest"),
                 F.collect_set("trending_date").alias("dates")))


def merge_latest_stats(parts: DataFrame) -> DataFrame:
    """Merge parts from any number of batches by (region, video_id).

    The later line wins by (trending_date, source_file, line_number), in
    whichever batch it came; date sets are unioned (at most one entry per
    trending day), so merging a file twice changes nothing.
    """
    return (parts.groupBy("region", "video_id")
            .agg(F.max_by("f", "latest").alias("f"), F.max("latest").alias("latest"),
                 F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates")))


def latest_stats_view(parts: DataFrame) -> DataFrame:
    """The latest-stats table's columns from stored parts."""
    return parts.select(
        "region", "video_id", F.size("dates").cast("bigint").alias("trending_days"),
        iso_date(F.array_min("dates")).alias("first_trending_date"),
        iso_date(F.array_max("dates")).alias("last_trending_date"),
        *[F.col(f"f.{c}").alias(c) for c in LATEST_FIGURES])


def video_latest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Latest trending figures and trending span of each regional video."""
    lines = video_lines(spark, folder, ["region", "video_id", "trending_date", *LATEST_FIGURES])
    return latest_stats_view(latest_stats_parts(lines))


def video_top_views(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most viewed videos of each region by peak views, ties at the cut kept."""
    peaks = (video_lines(spark, folder, ["region", "video_id", "views"])
             .where(F.col("views").isNotNull())
             .groupBy("region", "video_id").agg(F.max("views").alias("peak_views")))
    return top_ranked(peaks, ["region"], "peak_views", k, item=["video_id"])


def video_engagement_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct videos and like and comment rates per region and category."""
    lines = video_lines(spark, folder, ["region", "category_id", "video_id", "views", "likes",
                                        "comment_count"])

    def rate(part: str) -> Column:
        both = F.col(part).isNotNull() & F.col("views").isNotNull()
        views = F.sum(F.when(both, F.col("views")))
        return F.when(views != 0, F.sum(F.when(both, F.col(part))) / views)

    return (lines.groupBy("region", "category_id")
            .agg(F.count_distinct("video_id").alias("videos"),
                 rate("likes").alias("like_rate"), rate("comment_count").alias("comment_rate")))


def video_channel_leaderboard(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k channels of each region with the most distinct trending videos."""
    lines = video_lines(spark, folder, ["region", "channel_title", "video_id"])
    per_video = (lines.groupBy("region", "channel_title", "video_id")
                 .agg(F.count(F.lit(1)).alias("lines")))
    channels = (per_video.groupBy("region", "channel_title")
                .agg(F.count(F.lit(1)).alias("videos"), F.sum("lines").alias("trending_lines")))
    return top_ranked(channels, ["region"], "videos", k, item=["channel_title"])


def video_trending_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive trending days per regional video and the longest run."""
    days = (video_rows(spark, folder)
            .select("region", "video_id", iso_date("trending_date").alias("d"))
            .where(F.col("d").isNotNull()).distinct())
    w = Window.partitionBy("region", "video_id").orderBy("d")
    runs = (days.withColumn("run", F.date_sub("d", F.row_number().over(w).cast("int")))
            .groupBy("region", "video_id", "run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("d").alias("start")))
    longest = F.struct((-F.col("length")).alias("shorter"), F.col("start").alias("start"))
    return (runs.groupBy("region", "video_id")
            .agg(F.count(F.lit(1)).cast("int").alias("runs"),
                 F.max("length").cast("int").alias("longest_run"),
                 F.min_by("start", longest).alias("longest_run_start")))


def video_unmatched_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, lines whose category is missing from that region's current categories."""
    lines = video_lines(spark, folder, ["region", "category_id"])
    cats = (category_ids(cleanse_categories(read_table_file(spark, folder, "category_documents")))
            .where(F.col("category_id").isNotNull())
            .select("region", "category_id").distinct()
            .withColumn("matched", F.lit(True)))
    joined = join_dimension(lines, cats, ["region", "category_id"], how="left")
    unmatched = F.col("matched").isNull()
    return (joined.groupBy("region")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(unmatched).alias("unmatched"),
                 F.array_sort(F.collect_set(F.when(unmatched, F.col("category_id"))))
                 .alias("unmatched_ids")))


#: Estimates of distinct videos are within about 1 % (one standard error).
REACH_SKETCH = 14
REACH_DAYS = 28


def add_reach(rows: DataFrame, path: str) -> None:
    """Add a sketch of the distinct videos of each region and day in ``rows`` to those at ``path``.

    Sketches are merged when they are read, and a video counts once however
    often it was added, so a day can come in parts and again.
    """
    day = iso_date("trending_date")
    sketches = (rows.select("region", day.alias("trending_date"), "video_id").where("trending_date IS NOT NULL")
                .groupBy("region", "trending_date").agg(F.hll_sketch_agg("video_id", F.lit(REACH_SKETCH)).alias("videos")))
    write_parquet(sketches, path, mode="append")


def read_reach(spark: SparkSession, path: str, days: int = REACH_DAYS) -> DataFrame:
    """Distinct trending videos per region over the ``days`` days up to each day, from the sketches alone."""
    daily = (read_parquet(spark, path).groupBy("region", "trending_date").agg(F.hll_union_agg("videos").alias("videos"))
             .withColumn("day", F.unix_date("trending_date")))
    recent = Window.partitionBy("region").orderBy("day").rangeBetween(1 - days, 0)  # one row a day
    return daily.select("region", "trending_date", F.hll_sketch_estimate(F.hll_union_agg("videos").over(recent)).cast("double").alias(f"videos_{days}d"))


def video_reach_28day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trending videos per region over the last 28 days, from stored daily sketches."""
    path = Lake.for_run(spark, "video-reach").path("analytics", "video_reach")
    add_reach(read_table_file(spark, folder, "video_stats"), path)
    return read_reach(spark, path)


def category_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that two or more category ids share within a region's current list."""
    cats = cleanse_categories(read_table_file(spark, folder, "category_documents"))
    return (cats.where(F.col("snippet_title").isNotNull())
            .groupBy("region", trimmed("snippet_title").alias("snippet_title"))
            .agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.size("ids") >= 2)
            .select("region", "snippet_title", "ids", F.size("ids").cast("int").alias("id_count")))


def category_history(docs: DataFrame) -> DataFrame:
    """Versions of each (region, id) across deliveries, one per change of title or flag.

    Deliveries of a region are numbered in ``landed_at`` order (a window over a
    region's few deliveries). An item's appearances are then compared with its
    previous appearance: a gap in delivery numbers means a delivery omitted it.
    Rerunning over the same deliveries gives the same history.
    """
    deliveries = (docs.select("file_name", "landed_at").distinct()
                  .withColumn("region", region_of_category_file("file_name")))
    numbered = deliveries.withColumn(
        "seq", F.dense_rank().over(Window.partitionBy("region").orderBy("landed_at")))
    last_seq = numbered.groupBy("region").agg(F.max("seq").alias("last_seq"))
    items = (flatten_categories(docs, keep=["landed_at"])
             .where(F.col("id").isNotNull())
             .groupBy("region", "landed_at", "id")
             .agg(F.max_by(F.struct("snippet_title", "snippet_assignable"), F.col("position"))
                  .alias("s"))
             .select("region", "landed_at", "id", "s.snippet_title", "s.snippet_assignable"))
    seen = items.join(numbered.select("region", "landed_at", "seq"), ["region", "landed_at"])
    w = Window.partitionBy("region", "id").orderBy("seq")
    state = F.struct("snippet_title", "snippet_assignable")
    marked = (seen.withColumn("prev_seq", F.lag("seq").over(w))
              .withColumn("prev_state", F.lag(state).over(w))
              .withColumn("starts", F.col("prev_seq").isNull()
                          | (F.col("prev_seq") != F.col("seq") - 1)
                          | ~F.col("prev_state").eqNullSafe(state))
              .withColumn("version", F.sum(F.col("starts").cast("int")).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    versions = (marked.groupBy("region", "id", "version")
                .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq_seen"),
                     F.min("landed_at").alias("valid_from"),
                     F.min_by(state, F.col("seq")).alias("s")))
    vw = Window.partitionBy("region", "id").orderBy("version")
    with_next = versions.withColumn("next_first", F.lead("first_seq").over(vw))
    ending_seq = (F.when(F.col("next_first") == F.col("last_seq_seen") + 1, F.col("next_first"))
                  .when(F.col("last_seq_seen") < F.col("last_seq"), F.col("last_seq_seen") + 1))
    ends = (with_next.join(last_seq, "region").withColumn("end_seq", ending_seq))
    end_times = numbered.select("region", F.col("seq").alias("end_seq"),
                                F.col("landed_at").alias("valid_to"))
    return (ends.join(end_times, ["region", "end_seq"], "left")
            .select("region", "id", "s.snippet_title", "s.snippet_assignable", "valid_from",
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


def update_category_history(spark: SparkSession, docs: DataFrame, lake: Lake) -> DataFrame:
    """Add deliveries to the stored ones and bring the stored history up to date.

    Deliveries already stored aren't added again, and a region's history is
    rebuilt from its stored deliveries, so a repeated or interrupted run ends in
    the same table. Regions without a new delivery aren't touched.
    """
    received, table = lake.path("raw", "category_deliveries"), lake.path("cleansed", "category_history")
    docs = docs.select("file_name", "landed_at", "document")
    fresh = docs
    if files_exist(spark, f"{received}/_SUCCESS"):
        seen = read_parquet(spark, received).select("file_name", "landed_at")
        fresh = docs.join(seen, ["file_name", "landed_at"], "left_anti")
    write_parquet(fresh, received, mode="append")
    regions = docs.select(region_of_category_file("file_name").alias("region")).distinct()
    deliveries = read_parquet(spark, received)
    touched = deliveries.join(regions, region_of_category_file("file_name") == regions["region"], "left_semi")
    history = category_history(touched)
    add_batch(history, table)
    return read_latest(spark, table, ["region"], history.schema)


def category_scd(spark: SparkSession, folder: str) -> DataFrame:
    """History of each region's categories across document deliveries."""
    return update_category_history(spark, read_table_file(spark, folder, "category_documents"),
                                   Lake.for_run(spark, "category-scd"))


# ---------------------------------------------------------------- landing

REGIONAL_FILE = r"^([A-Za-z]{2})videos"


def land_regional_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Land flat ``XXvideos*.csv`` files into ``region=xx`` folders of the raw zone.

    The region is the file name's two letters, lower-cased. Dynamic partition
    overwrite replaces a region's files on a rerun instead of adding to them.
    Returns the landed rows read back from ``dst``.
    """
    raw = read_matching(spark, src, "[A-Za-z][A-Za-z]videos*.csv", "csv", header="true",
                        escape='"', multiLine="true", ignoreLeadingWhiteSpace="false",
                        ignoreTrailingWhiteSpace="false")
    named = raw.select("*", F.col("_metadata.file_name").alias("file_name"),
                       F.lower(F.regexp_extract(F.col("_metadata.file_name"), REGIONAL_FILE, 1))
                       .alias("region"))
    (named.hint("rebalance", "region").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("region").csv(dst))
    landed = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("basePath", dst).csv(dst))
    return landed.select("file_name", F.col("line_number").try_cast("bigint").alias("line_number"),
                         "video_id", "trending_date", "region")
