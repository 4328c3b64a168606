"""Green taxi trips: raw landed lines to typed trips, fare totals and trip analytics.

The raw table holds one row per landed CSV line, all 19 trip fields as text,
plus ``source_file``, ``line_number`` and ``landed_at``. Files under
``data/raw/yellow/`` are decoys. A chunk delivered twice repeats
``(source_file, line_number)``; analytics count such a line once, while the
fare report, like the warehouse load it feeds, counts every row.

Every job here is one declarative plan over the raw table: filters on
``source_file`` reach the Parquet scan, only the columns a job uses are read,
and every aggregate runs partially before its shuffle.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.parse import text_to, text_to_double, text_to_long, trimmed, wallclock_timestamp
from tributary.lake import Lake
from tributary.operators.analytics import (
    BROADCAST_LIMIT_BYTES, deal_rows, drop_copies, exact_parts, exact_sum, join_dimension, join_skewed, plan_size_bytes, top_ranked,
)
from tributary.operators.cleanse import apply_mapping, drop_null_fields, drop_null_rows, resolve_choice
from tributary.session import cut_lineage
from tributary.sinks.batches import compact_batches, read_batches
from tributary.sinks.files import load_table, write_parquet, write_table
from tributary.sources.catalog import (
    crawl_schema, ensure_database, ensure_table, read_table, register_table, schema_from_crawl,
)
from tributary.sources.deliveries import read_deliveries, take_deliveries
from tributary.sources.files import files_exist, read_parquet, read_table_file

log = logging.getLogger("tributary.trips")

GREEN_PREFIX = "data/raw/green/"
LINE_KEY = ["source_file", "line_number"]

# The 19 trip fields as (source, source type, target, target type), in file order.
TRIP_MAPPING: list[tuple[str, str, str, str]] = [
    ("vendorid", "long", "vendorid", "bigint"),
    ("lpep_pickup_datetime", "string", "lpep_pickup_datetime", "string"),
    ("lpep_dropoff_datetime", "string", "lpep_dropoff_datetime", "string"),
    ("store_and_fwd_flag", "string", "store_and_fwd_flag", "string"),
    ("ratecodeid", "long", "ratecodeid", "bigint"),
    ("pulocationid", "long", "pulocationid", "bigint"),
    ("dolocationid", "long", "dolocationid", "bigint"),
    ("passenger_count", "long", "passenger_count", "bigint"),
    ("trip_distance", "double", "trip_distance", "double"),
    ("fare_amount", "double", "fare_amount", "double"),
    ("extra", "double", "extra", "double"),
    ("mta_tax", "double", "mta_tax", "double"),
    ("tip_amount", "double", "tip_amount", "double"),
    ("tolls_amount", "double", "tolls_amount", "double"),
    ("ehail_fee", "string", "ehail_fee", "string"),
    ("improvement_surcharge", "double", "improvement_surcharge", "double"),
    ("total_amount", "double", "total_amount", "double"),
    ("payment_type", "long", "payment_type", "bigint"),
    ("trip_type", "long", "trip_type", "bigint"),
]
TRIP_FIELDS = [m[0] for m in TRIP_MAPPING]
TRIP_CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
TRIP_TYPES = {m[2]: m[3] for m in TRIP_MAPPING}
# The fare aggregate's columns; they survive the always-null column drop.
AGGREGATE_KEYS = ["pulocationid", "trip_type", "payment_type"]
AGGREGATE_COLUMNS = [*AGGREGATE_KEYS, "fare_amount"]
FARE_TOTALS_DDL = ("pulocationid bigint, trip_type bigint, payment_type bigint, "
                   "total_fare_amount double")


# ---------------------------------------------------------------- inputs

def green_rows(raw: DataFrame) -> DataFrame:
    """Rows of files landed under ``data/raw/green/``; a prefix filter the scan can push down.

    Trip files themselves don't name their source, so all of their rows are kept.
    """
    if "source_file" not in raw.columns:
        return raw
    return raw.where(F.col("source_file").startswith(GREEN_PREFIX))


def distinct_lines(raw: DataFrame, **columns: Column) -> DataFrame:
    """Green lines with twice-delivered copies collapsed, carrying the parsed ``columns``.

    Fields are parsed before the shuffle, so only the key and typed (mostly
    fixed-width) values travel, and the de-duplication runs as a hash aggregate.
    """
    return drop_copies(green_rows(raw).select(
        *LINE_KEY, *[expr.alias(name) for name, expr in columns.items()]), LINE_KEY)


def num(name: str) -> Column:
    """Trip field ``name`` parsed to its mapped type (bigint or double); text stays text."""
    kind = TRIP_TYPES[name]
    if kind == "bigint":
        return text_to_long(name)
    if kind == "double":
        return text_to_double(name)
    return F.col(name)


def pickup() -> Column:
    return wallclock_timestamp("lpep_pickup_datetime")


def dropoff() -> Column:
    return wallclock_timestamp("lpep_dropoff_datetime")


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "green_trips")


# ---------------------------------------------------------------- transform

def type_trips(raw: DataFrame) -> DataFrame:
    """Green rows typed by the 19-column mapping; copies and all-null rows kept."""
    return apply_mapping(green_rows(raw), TRIP_MAPPING)


def transform(raw: DataFrame, dst: str) -> DataFrame:
    """Type green rows, drop always-null columns (keeping the aggregate's four) and
    replace the Parquet at ``dst``; returns the written table."""
    typed = drop_null_fields(type_trips(raw), keep=AGGREGATE_COLUMNS)
    write_parquet(typed, dst, mode="overwrite")
    return read_parquet(raw.sparkSession, dst)


def take_trip_files(spark: SparkSession, glob: str, table: str) -> DataFrame:
    """Bring new and replaced files of green trip lines into ``table``; returns the whole table.

    A file that was corrected under its old name replaces its own rows and no others.
    """
    def typed(files: list[str]) -> DataFrame:
        lines = read_parquet(spark, files).select("*", "_metadata")
        mapped = [text_to(F.col(c), TRIP_TYPES[c]).alias(c) for c in TRIP_FIELDS]
        return lines.select("source_file", *mapped, "_metadata")

    log.info("took %d files into %s", take_deliveries(spark, glob, table, typed), table)
    return drop_null_fields(read_deliveries(spark, table), keep=["source_file", *AGGREGATE_COLUMNS])


def compact_trips(spark: SparkSession, path: str) -> DataFrame:
    """Merge the small files that batch-by-batch loading left in the typed trips at ``path``; returns the whole table."""
    merged = compact_batches(spark, path)
    log.info("merged the files of %d batches of %s", merged, path)
    return drop_null_fields(read_batches(spark, path), keep=AGGREGATE_COLUMNS)


def transform_table(spark: SparkSession, database: str, table: str, dst: str) -> DataFrame:
    """The transform job over the raw table registered as ``database.table``."""
    return transform(read_table(spark, database, table), dst)


def trip_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Raw green lines to typed trips in the transformed zone, read by catalog name."""
    lake = Lake.for_run(spark, "trip-transform")
    ensure_database(spark, lake.raw_db, lake.path("_catalog", lake.raw_db))
    register_table(spark, f"{folder.rstrip('/')}/green_trips.parquet", "parquet", lake.raw_db, "green")
    return transform_table(spark, lake.raw_db, "green", lake.path("data", "transformed", "green"))


# ---------------------------------------------------------------- fare totals

def fare_totals(typed: DataFrame) -> DataFrame:
    """Sum of fare_amount by pickup location, trip type and payment type.

    Every row counts (copies, negative fares); NULL keys group together; an
    all-NULL group gives NULL. The sum is exact (decimal) and returned as double.
    """
    return typed.groupBy(*AGGREGATE_KEYS).agg(
        exact_sum("fare_amount").alias("total_fare_amount"))


def fare_aggregate_job(spark: SparkSession, argv: Sequence[str]) -> DataFrame:
    """The standalone aggregation step: ``<input> <output> <run> <task> <correlation id>``.

    Reads typed trip Parquet from the input path, overwrites fare totals at the
    output path and logs start and stop with the correlation id.
    """
    if len(argv) != 5:
        raise SystemExit("usage: fare_aggregate <input_path> <output_path> <run> <task> <correlation_id>")
    input_path, output_path, run, task, correlation = argv
    correlation_id = f"{run}.{task} {correlation}"
    log.info("fare aggregate started: %s", correlation_id)
    totals = fare_totals(spark.read.parquet(input_path))
    write_parquet(totals, output_path, mode="overwrite")
    log.info("fare aggregate stopped: %s", correlation_id)
    return spark.read.parquet(output_path)


def trip_fare_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Fare totals through the standalone step, over typed trips the transform wrote."""
    lake = Lake.for_run(spark, "trip-fare-aggregate")
    typed_path = lake.path("data", "transformed", "green")
    transform(raw_trips(spark, folder), typed_path)
    return fare_aggregate_job(
        spark, [typed_path, lake.path("data", "aggregated", "green"), "trips", "aggregate", lake.root])


def raw_csv_schema(crawl: DataFrame) -> T.StructType:
    """The types a crawl of trip files found, for reading them by.

    A column stays text where a typed read could change what the mapping makes
    of it: decimals in a column of whole numbers, or digits in a text column.
    """
    def kept(field: T.StructField) -> T.DataType:
        mapped, found = TRIP_TYPES.get(field.name), field.dataType.simpleString()
        return T.DoubleType() if (found, mapped) == ("bigint", "double") else field.dataType if found == mapped else T.StringType()

    return T.StructType([T.StructField(f.name, kept(f)) for f in schema_from_crawl(crawl)])


def fare_report(spark: SparkSession, raw_path: str, lake: Lake, fmt: str = "parquet") -> DataFrame | None:
    """The flagship pipeline from landed raw trips to the warehouse fare table.

    ``raw_path`` holds the raw table as Parquet, or with ``fmt='csv'`` the green
    trip files themselves, each with a header.

    Returns None, touching nothing, when no green file has landed. Otherwise:
    infer the raw schema and register the raw table with it, transform to typed
    Parquet, overwrite the aggregated Parquet, create the reporting schema and
    table if missing and load the totals by position. The load overwrites, so a rerun on unchanged input leaves the
    warehouse table as it was.
    """
    if fmt == "csv":
        landed = files_exist(spark, f"{raw_path}/*")
    else:
        landed = not green_rows(read_parquet(spark, raw_path)).select("source_file").isEmpty()
    if not landed:
        log.info("no green trip file has landed; nothing to do")
        return None
    ensure_database(spark, lake.raw_db, lake.path("_catalog", lake.raw_db))
    crawl = crawl_schema(spark, raw_path, fmt)
    if fmt == "csv":
        table = register_table(spark, raw_path, "csv", lake.raw_db, "green", schema=raw_csv_schema(crawl), options=TRIP_CSV_OPTIONS)
    else:
        table = register_table(spark, raw_path, fmt, lake.raw_db, "green", schema=schema_from_crawl(crawl))
    typed = transform_table(spark, lake.raw_db, "green", lake.path("data", "transformed", "green"))
    write_parquet(fare_totals(typed), lake.path("data", "aggregated", "green"), mode="overwrite")
    ensure_database(spark, lake.warehouse_db, lake.path("_catalog", lake.warehouse_db))
    target = f"{lake.warehouse_db}.green"
    ensure_table(spark, target, FARE_TOTALS_DDL, lake.path("warehouse", "green"))
    load_table(spark, lake.path("data", "aggregated"), target, mode="overwrite")
    log.info("loaded fare totals from %s into %s", table, target)
    return spark.table(target)


def trip_fare_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fare totals by location, trip type and payment type, landed raw trips to warehouse."""
    lake = Lake.for_run(spark, "trip-fare-report")
    return fare_report(spark, f"{folder.rstrip('/')}/green_trips.parquet", lake)


# ---------------------------------------------------------------- analytics

def trip_daily_fare_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and fare and total sums per pickup date (NULL date for unreadable pickups)."""
    lines = distinct_lines(raw_trips(spark, folder), pickup_date=F.to_date(pickup()),
                           fare=num("fare_amount"), total=num("total_amount"))
    return (lines.groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("fare").alias("fare_total"),
                 exact_sum("total").alias("amount_total")))


def trip_month_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup month's trips and fares as known after each day on which files landed."""
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))  # the UTC date
    lines = distinct_lines(raw_trips(spark, folder), month=F.date_format(pickup(), "yyyy-MM"), landed_date=landed,
                           fare=num("fare_amount"))
    exact, rest = exact_parts(F.col("fare"))
    days = lines.groupBy("month", "landed_date").agg(F.count(F.lit(1)).alias("new_trips"), F.sum(exact).alias("exact"), F.sum(rest).alias("rest"))
    to_date = Window.partitionBy("month").orderBy("landed_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda exact, rest: F.coalesce(exact.cast("double"), F.lit(0.0)) + rest
    return days.select(
        "month", "landed_date", "new_trips", total(F.col("exact"), F.col("rest")).alias("new_fares"),
        F.sum("new_trips").over(to_date).alias("trips_to_date"),
        total(F.sum("exact").over(to_date), F.sum("rest").over(to_date)).alias("fares_to_date"))


def trip_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean distance by weekday (1 = Monday) and hour of the written pickup."""
    t = distinct_lines(raw_trips(spark, folder), t=pickup(), d=num("trip_distance"))
    return (t.where("t IS NOT NULL")
            .groupBy((F.weekday(F.to_date("t")) + 1).cast("int").alias("weekday"),
                     F.hour("t").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("d").alias("avg_distance")))


#: Weeks whose mean may serve as the forecast; the best in the test weeks is taken.
FORECAST_WEEKS = (1, 2, 4, 8)
TEST_WEEKS = (1, 2)


def trip_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's trips per hour of the last week, forecast from the weeks before, beside the real ones.

    The forecast is the location's mean for that hour of the week over the last
    few weeks. How many weeks is settled by forecasting the two weeks before the
    last one in the same way.
    """
    trips = distinct_lines(raw_trips(spark, folder), pulocationid=num("pulocationid"), t=pickup())
    hours = cut_lineage(trips.where("pulocationid IS NOT NULL AND t IS NOT NULL")
                        .groupBy("pulocationid", F.to_date("t").alias("day"), F.hour("t").alias("hour"))
                        .agg(F.count(F.lit(1)).alias("trips")))
    last = F.lit(hours.agg(F.max("day")).first()[0]).cast("date")
    back = F.datediff(last, "day")  # days before the last one
    dated = hours.select("pulocationid", F.floor(back / 7).cast("int").alias("week"),
                         ((6 - back % 7) * 24 + F.col("hour")).cast("int").alias("slot"), "trips")
    weeks = range(max(TEST_WEEKS) + max(FORECAST_WEEKS) + 1)
    counts = dated.where(F.col("week") <= weeks[-1]).groupBy("pulocationid", "slot").agg(
        *[F.sum(F.when(F.col("week") == w, F.col("trips")).otherwise(0)).alias(f"w{w}") for w in weeks])
    places = dated.where("week > 0").select("pulocationid").distinct()
    grid = cut_lineage(places.select("pulocationid", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
                       .join(counts, ["pulocationid", "slot"], "left").fillna(0))

    def mean(week: int, n: int) -> Column:
        """Mean of the ``n`` weeks before ``week``."""
        return sum((F.col(f"w{week + i}") for i in range(1, n + 1)), F.lit(0)) / n

    errors = grid.agg(*[F.sum(sum((F.pow(F.col(f"w{w}") - mean(w, n), F.lit(2)) for w in TEST_WEEKS), F.lit(0.0)))
                        for n in FORECAST_WEEKS]).first()
    best = min(zip([e or 0.0 for e in errors], FORECAST_WEEKS))[1]
    start = F.date_sub(last, 6).cast("timestamp_ntz")
    return grid.select("pulocationid", (start + F.make_dt_interval(hours="slot")).alias("hour_start"),
                       mean(0, best).alias("forecast_trips"), F.col("w0").alias("actual_trips"))


def trip_location_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup location: trips, mean distance and fare, total fare, tip share of card trips."""
    t = distinct_lines(raw_trips(spark, folder), pulocationid=num("pulocationid"),
                       d=num("trip_distance"), fare=num("fare_amount"), tip=num("tip_amount"),
                       pay=num("payment_type"))
    card = (F.col("pay") == 1) & (F.col("fare") > 0) & F.col("tip").isNotNull()
    tips = exact_sum(F.when(card, F.col("tip")))
    fares = exact_sum(F.when(card, F.col("fare")))
    return (t.groupBy("pulocationid")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("d").alias("avg_distance"),
                 F.avg("fare").alias("avg_fare"), exact_sum("fare").alias("total_fare"),
                 (tips / fares).alias("card_tip_share")))


def _od_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = distinct_lines(raw_trips(spark, folder), pulocationid=num("pulocationid"),
                           dolocationid=num("dolocationid"), fare=num("fare_amount"),
                           d=num("trip_distance"))
    return lines.where("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")


def trip_od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, fare total and mean distance for every pickup and dropoff location pair."""
    return (_od_lines(spark, folder).groupBy("pulocationid", "dolocationid")
            .agg(F.count(F.lit(1)).alias("trips"), exact_sum("fare").alias("fare_total"),
                 F.avg("d").alias("avg_distance")))


def trip_top_routes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k busiest location pairs by trips (ties at the cut kept), with their mean fare."""
    pairs = (_od_lines(spark, folder).groupBy("pulocationid", "dolocationid")
             .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("avg_fare")))
    return top_ranked(pairs, [], "trips", k, item=["pulocationid", "dolocationid"])


def trip_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips, mean tip and mean total amount by payment type."""
    lines = distinct_lines(raw_trips(spark, folder), payment_type=num("payment_type"),
                           tip=num("tip_amount"), total=num("total_amount"))
    per_type = (lines.groupBy("payment_type")
                .agg(F.count(F.lit(1)).alias("trips"), F.avg("tip").alias("avg_tip"),
                     F.avg("total").alias("avg_total")))
    # One row per payment type: the total over this small result is cheap.
    everything = Window.partitionBy()
    return per_type.select("payment_type", "trips",
                           (F.col("trips") / F.sum("trips").over(everything)).alias("trip_share"),
                           "avg_tip", "avg_total")


def trip_store_forward_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each vendor's trips that were stored in the vehicle and forwarded later."""
    flag = F.lower(trimmed("store_and_fwd_flag"))
    lines = distinct_lines(raw_trips(spark, folder), vendorid=num("vendorid"),
                           flagged=F.when(flag.isNotNull(), (flag == "y").cast("int")))
    return (lines.groupBy("vendorid")
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum("flagged") / F.count("flagged")).alias("flagged_share")))


def trip_vendor_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips and fare, tip and total sums per vendor."""
    lines = distinct_lines(raw_trips(spark, folder), vendorid=num("vendorid"), t=pickup(),
                           fare=num("fare_amount"), tip=num("tip_amount"), total=num("total_amount"))
    return (lines.groupBy("vendorid", F.date_format("t", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("fare").alias("fare_total"),
                 exact_sum("tip").alias("tip_total"),
                 exact_sum("total").alias("amount_total")))


def trip_rolling_7day(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup location and day, with the trailing seven-calendar-day total.

    Daily counts are aggregated first, so each location's window holds at most
    one row per day, however many trips it has.
    """
    lines = distinct_lines(raw_trips(spark, folder), pulocationid=num("pulocationid"),
                           pickup_date=F.to_date(pickup()))
    daily = (lines.where("pulocationid IS NOT NULL AND pickup_date IS NOT NULL")
             .groupBy("pulocationid", "pickup_date").agg(F.count(F.lit(1)).alias("trips")))
    week = (Window.partitionBy("pulocationid").orderBy(F.unix_date("pickup_date"))
            .rangeBetween(-6, 0))
    return daily.withColumn("trips_7d", F.sum("trips").over(week))


def _durations(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_lines(raw_trips(spark, folder), pulocationid=num("pulocationid"),
                          start=pickup(), end=dropoff())


def trip_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile trip minutes per pickup location.

    ``percentile`` keeps a count per distinct duration (bounded by the second
    resolution of the times), merged across partitions, not a list of rows.
    """
    d = (_durations(spark, folder)
         .select("pulocationid",
                 (F.timestamp_diff("SECOND", F.col("start"), F.col("end")) / 60.0).alias("minutes"))
         .where("minutes IS NOT NULL AND minutes >= 0"))
    return (d.groupBy("pulocationid")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile("minutes", [0.5, 0.9]).alias("p"))
            .select("pulocationid", "trips", F.col("p")[0].alias("median_minutes"),
                    F.col("p")[1].alias("p90_minutes")))


def trip_fare_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip's fare beside the median fare of its route, to find trips that cost too much or too little."""
    fares = distinct_lines(raw_trips(spark, folder), pulocationid=num("pulocationid"), dolocationid=num("dolocationid"),
                           fare_amount=num("fare_amount")).dropna()
    route = ["pulocationid", "dolocationid"]
    medians = cut_lineage(fares.groupBy(*route).agg(F.count(F.lit(1)).alias("route_trips"), F.median("fare_amount").alias("route_median_fare")))
    small = (plan_size_bytes(medians) or BROADCAST_LIMIT_BYTES) < BROADCAST_LIMIT_BYTES
    joined = join_dimension(fares, medians, route) if small else join_skewed(fares, medians, route, LINE_KEY)
    return joined.select(*LINE_KEY, *route, "fare_amount", "route_trips", "route_median_fare",
                         F.try_divide("fare_amount", "route_median_fare").alias("fare_ratio"))


def trip_fare_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fares per pickup location.

    ``percentile_approx`` keeps a bounded sketch per group; ``accuracy`` 10000
    bounds the rank error to n/10000, well inside one percent.
    """
    f = (distinct_lines(raw_trips(spark, folder), pulocationid=num("pulocationid"),
                        fare=num("fare_amount"))
         .where("fare IS NOT NULL"))
    return (f.groupBy("pulocationid")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx("fare", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("pulocationid", "trips", F.col("q")[0].alias("p50_fare"),
                    F.col("q")[1].alias("p90_fare"), F.col("q")[2].alias("p99_fare")))


def trip_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most trips in progress at one moment and the first moment it happens.

    A trip adds one at its pickup and takes one off at its dropoff. These changes
    are summed per second first, so what follows depends on the length of the
    calendar and not on the number of trips or how long they last. Trips still in
    progress at midnight are carried into the next day as one change. Few trips share
    a second, so changes are dealt out before they are summed, and then day by day.
    """
    d = _durations(spark, folder).where("start IS NOT NULL AND end IS NOT NULL AND end > start")
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("delta")),
                             F.struct(F.col("end").alias("at"), F.lit(-1).alias("delta"))))
    changes = cut_lineage(deal_rows(d.select(ends.alias("e")).select("e.*"), ["at"])
                          .groupBy("at").agg(F.sum("delta").alias("delta"))
                          .select(F.to_date("at").alias("day"), "at", "delta"))
    days = Window.orderBy("day")  # over one row per calendar day
    overnight = (changes.groupBy("day").agg(F.sum("delta").alias("net"))
                 .select("day", F.sum("net").over(days).alias("delta"), F.lead("day").over(days).alias("until"))
                 .where("delta > 0")
                 .select(F.explode(F.sequence(F.date_add("day", 1), "until")).alias("day"), "delta"))
    moments = changes.unionByName(overnight.withColumn("at", F.col("day").cast("timestamp_ntz")))
    per_moment = deal_rows(moments, ["day"]).groupBy("day", "at").agg(F.sum("delta").alias("delta"))
    running = per_moment.withColumn(
        "in_progress",
        F.sum("delta").over(Window.partitionBy("day").orderBy("at")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The earliest moment among those with the most trips in progress.
    first_peak = F.struct((-F.col("in_progress")).alias("fewer"), F.col("at").alias("at"))
    return (running.groupBy("day")
            .agg(F.max("in_progress").cast("bigint").alias("peak_trips"),
                 F.min_by("at", first_peak).alias("peak_at"))
            .where("peak_trips > 0"))  # a day on which trips only end at midnight has none


def trip_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file (decoys included): rows, lines, pickup range, lateness, lines off-month.

    Lines are collapsed first (copies are equal), then files; both are plain
    aggregates, so no distinct-count expansion is needed.
    """
    raw = raw_trips(spark, folder)
    per_line = (raw.groupBy("source_file", "line_number")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max("landed_at").alias("landed_at"),
                     F.max(pickup()).alias("pickup")))
    month_text = F.regexp_extract("source_file", r"tripdata_([0-9]{4}-[0-9]{2})", 1)
    file_month = F.when(month_text != "", month_text)
    per_file = (per_line.groupBy("source_file")
                .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("lines"),
                     F.max("landed_at").alias("landed_at"),
                     F.min("pickup").alias("first_pickup"), F.max("pickup").alias("last_pickup"),
                     F.count_if(F.date_format("pickup", "yyyy-MM") != file_month)
                     .alias("out_of_month"))
                .withColumn("file_month", file_month))
    next_month = F.add_months(F.try_to_date(F.concat(F.col("file_month"), F.lit("-01")), "yyyy-MM-dd"), 1)
    month_end = F.try_make_timestamp(F.year(next_month), F.month(next_month), F.lit(1),
                                     F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.floor((F.unix_micros("landed_at") - F.unix_micros(month_end)) / F.lit(86_400_000_000))
    return per_file.select(
        "source_file",
        F.col("source_file").startswith(GREEN_PREFIX).alias("is_green"),
        "row_count", "lines", "landed_at", "file_month", "first_pickup", "last_pickup",
        F.col("out_of_month").cast("bigint").alias("out_of_month"),
        late.cast("int").alias("days_late"))


def trip_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct set of the 19 raw fields, with its first occurrence and count.

    Trips repeat little, so they are dealt out before they are grouped. Only empty
    lines may be many; those are combined in each task first.
    """
    lake = Lake.for_run(spark, "trip-dedup")
    green = green_rows(raw_trips(spark, folder))
    empty = F.coalesce(*[F.col(c) for c in TRIP_FIELDS]).isNull()
    # The 19 fields grouped as one array key: exact, NULL matching NULL.
    keyed = [*LINE_KEY, F.array(*[F.col(c) for c in TRIP_FIELDS]).alias("fields")]

    def collapse(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("fields")
                .agg(F.min(F.struct(*LINE_KEY)).alias("first"), F.count(F.lit(1)).alias("occurrences"))
                .select("first.source_file", "first.line_number", "occurrences",
                        *[F.col("fields")[i].alias(c) for i, c in enumerate(TRIP_FIELDS)]))

    trips = collapse(deal_rows(green.where(~empty).select(*keyed), ["fields"])).unionByName(
        collapse(green.where(empty).select(*keyed)))
    ensure_database(spark, lake.cleansed_db, lake.path("_catalog", lake.cleansed_db))
    name = f"{lake.cleansed_db}.green_trips_distinct"
    write_table(trips, name, lake.path("cleansed", "green_trips_distinct"))
    return spark.table(name)


def trip_null_row_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Green rows whose trip type or payment type (or both) is a whole number."""
    rows = green_rows(raw_trips(spark, folder)).select(
        *LINE_KEY, num("trip_type").alias("trip_type"), num("payment_type").alias("payment_type"))
    return drop_null_rows(rows, ["trip_type", "payment_type"])


def trip_mixed_type_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Raw fare text as a struct with one field per value type seen (double, string)."""
    rows = green_rows(raw_trips(spark, folder)).select(*LINE_KEY, "fare_amount")
    return resolve_choice(rows, ["fare_amount"], widen=True)


def main(argv: Sequence[str] | None = None) -> None:
    """Command line for the standalone aggregation step."""
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("fare-aggregate").getOrCreate()
    fare_aggregate_job(spark, list(sys.argv[1:] if argv is None else argv))


if __name__ == "__main__":
    main()
