"""Football fixtures: recorded API responses to snapshots, latest state, exports and tables.

Each response body is ``{"get", "parameters", "errors", "results", "paging",
"response": [...]}`` with one record per fixture. The same league and season
is fetched day after day, so a fixture appears in many responses while its
status and score change.

Bodies are parsed once with a fixed record schema (``from_json``): goals are
read as text so a JSON number and numeric text both come through, and arrays
stay whole. Records are unwrapped with ``posexplode``; everything after that is
aggregates and windows over one fixture's (or one team's) snapshots.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.parse import text_to_long
from tributary.lake import Lake
from tributary.operators.analytics import with_position
from tributary.operators.cleanse import rename_columns, resolve_choice
from tributary.operators.json_types import field_path, field_types
from tributary.operators.nested import flatten, unwrap
from tributary.sinks.batches import add_batch, complete_batches, read_latest, read_parts
from tributary.sinks.files import write_csv, write_parquet
from tributary.sources.api import fetch_json
from tributary.sources.catalog import ensure_database
from tributary.session import cut_lineage
from tributary.sources.files import read_parquet, read_table_file

# One fixture record, fields in the order the API sends them.
RECORD_SCHEMA = (
    "fixture struct<id bigint, referee string, timezone string, date string, timestamp bigint, "
    "venue struct<id bigint, name string, city string>, status struct<code string, elapsed bigint>>, "
    "league struct<id bigint, season bigint, round string>, "
    "teams struct<home struct<id bigint, name string>, away struct<id bigint, name string>>, "
    "goals struct<home string, away string>, "
    "broadcast array<string>"
)
BODY_SCHEMA = f"response array<struct<{RECORD_SCHEMA}>>"
# The same record with goals.home kept as JSON, to see its JSON type.
RAW_GOALS_BODY_SCHEMA = ("response array<struct<fixture struct<id bigint>, "
                         "goals struct<home variant>>>")

SNAPSHOT_COLUMNS = ["request_id", "requested_at", "index", "fixture_id", "fixture_date",
                    "fixture_status_code", "goals_home", "goals_away", "league_id",
                    "league_season", "teams_home_id", "teams_away_id"]
LATEST_COLUMNS = ["fixture_id", "league_id", "league_season", "fixture_date", "status_code",
                  "goals_home", "goals_away", "home_team_id", "home_team", "away_team_id",
                  "away_team", "first_seen_at", "last_seen_at", "responses"]


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "api_responses")


def response_records(body: Column | str) -> Column:
    """The JSON text of the body's ``response`` member (NULL when absent)."""
    return F.get_json_object(F.col(body) if isinstance(body, str) else body, "$.response")


def record_count(body: Column | str) -> Column:
    """Length of the body's ``response`` array; NULL when the body holds no such array."""
    return F.json_array_length(response_records(body))


def successful(resp: DataFrame) -> DataFrame:
    """Responses with status 200 whose body holds a ``response`` array."""
    return resp.where((F.col("http_status") == 200) & record_count("body").isNotNull())


def records(resp: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each successful response: request columns, ``index`` and ``record``."""
    keep = keep or ["request_id", "requested_at", "league", "season"]
    parsed = successful(resp).select(*keep, F.from_json("body", BODY_SCHEMA).alias("b"))
    return unwrap(parsed.select(*keep, F.col("b.response").alias("response")), "response",
                  keep=keep, index="index", record="record")


def goals(c: Column) -> Column:
    """A goals value that was a JSON number or numeric text, as bigint."""
    return text_to_long(c)


def snapshot_rows(resp: DataFrame) -> DataFrame:
    """The snapshot table: one row per record per successful response."""
    r = records(resp)
    return r.select(
        "request_id", "requested_at", F.col("index").cast("bigint").alias("index"),
        F.col("record.fixture.id").alias("fixture_id"),
        F.col("record.fixture.date").alias("fixture_date"),
        F.col("record.fixture.status.code").alias("fixture_status_code"),
        goals(F.col("record.goals.home")).alias("goals_home"),
        goals(F.col("record.goals.away")).alias("goals_away"),
        F.col("record.league.id").alias("league_id"),
        F.col("record.league.season").alias("league_season"),
        F.col("record.teams.home.id").alias("teams_home_id"),
        F.col("record.teams.away.id").alias("teams_away_id"))


def append_snapshots(spark: SparkSession, resp: DataFrame, table: str, path: str) -> DataFrame:
    """Append the records of responses not yet in the snapshot table; return the table.

    Responses already present (by request_id) are skipped, so appending the same
    day twice adds nothing.
    """
    new = snapshot_rows(resp)
    if spark.catalog.tableExists(table):
        seen = spark.table(table).select("request_id").distinct()
        new = new.join(seen, "request_id", "left_anti").select(*SNAPSHOT_COLUMNS)
        new.write.mode("append").insertInto(table)
    else:
        new.write.mode("append").format("parquet").option("path", path).saveAsTable(table)
    return spark.table(table)


def fixture_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Unwrap and flatten every fixture record of every successful response."""
    lake = Lake.for_run(spark, "fixture-snapshots")
    ensure_database(spark, lake.raw_db, lake.path("_catalog", lake.raw_db))
    return append_snapshots(spark, responses(spark, folder), f"{lake.raw_db}.fixture_snapshots",
                            lake.path("raw", "fixture_snapshots"))


# ---------------------------------------------------------------- latest state

def latest_parts(resp: DataFrame) -> DataFrame:
    """Per fixture: the latest record (by requested_at, request_id, element) and seen range."""
    r = records(resp).where(F.col("record.fixture.id").isNotNull())
    state = F.struct(
        F.col("record.league.id").alias("league_id"),
        F.col("record.league.season").alias("league_season"),
        F.col("record.fixture.date").alias("fixture_date"),
        F.col("record.fixture.status.code").alias("status_code"),
        goals(F.col("record.goals.home")).alias("goals_home"),
        goals(F.col("record.goals.away")).alias("goals_away"),
        F.col("record.teams.home.id").alias("home_team_id"),
        F.col("record.teams.home.name").alias("home_team"),
        F.col("record.teams.away.id").alias("away_team_id"),
        F.col("record.teams.away.name").alias("away_team"),
        F.col("record.fixture.timestamp").alias("kickoff_epoch"),
        F.col("record.fixture.referee").alias("referee"))
    order = F.struct("requested_at", "request_id", "index")
    return (r.groupBy(F.col("record.fixture.id").alias("fixture_id"))
            .agg(F.max_by(state, order).alias("s"), F.max(order).alias("latest"),
                 F.min("requested_at").alias("first_seen_at"),
                 F.max("requested_at").alias("last_seen_at"),
                 F.count_distinct("request_id").alias("responses")))


def merge_latest(parts: DataFrame) -> DataFrame:
    """Merge the per-fixture parts of any number of batches.

    The later state wins by (requested_at, request_id, element), so a response
    older than the stored state changes nothing; seen ranges widen and response
    counts add (batches hold responses not merged before).
    """
    return (parts.groupBy("fixture_id")
            .agg(F.max_by("s", "latest").alias("s"), F.max("latest").alias("latest"),
                 F.min("first_seen_at").alias("first_seen_at"),
                 F.max("last_seen_at").alias("last_seen_at"),
                 F.sum("responses").alias("responses")))


def latest_view(parts: DataFrame) -> DataFrame:
    """The upserted fixtures table's columns from stored parts."""
    return parts.select("fixture_id", "s.league_id", "s.league_season", "s.fixture_date",
                        "s.status_code", "s.goals_home", "s.goals_away", "s.home_team_id",
                        "s.home_team", "s.away_team_id", "s.away_team", "first_seen_at",
                        "last_seen_at", F.col("responses").cast("bigint").alias("responses"))


def latest_fixtures(resp: DataFrame) -> DataFrame:
    """Each fixture's latest reported state over all ``resp``."""
    return latest_view(latest_parts(resp))


def upsert_fixtures(spark: SparkSession, resp: DataFrame, lake: Lake, table_dir: str,
                    snapshot_table: str) -> DataFrame:
    """Merge responses not merged before into the fixtures state; return the merged parts.

    Each run adds a batch of per-fixture parts and then the ids of its
    responses, which make the batch count. So a run that stops anywhere can be
    repeated, a repeated day changes nothing, and nothing stored is rewritten.
    """
    parts, requests = f"{table_dir}/parts", f"{table_dir}/requests"
    done = complete_batches(spark, requests)
    ids = resp.select("request_id")
    fresh = resp.join(read_parts(spark, requests, ids.schema, done), "request_id", "left_anti")
    number = max(done, default=-1) + 1
    found = latest_parts(fresh)
    write_parquet(found, f"{parts}/batch={number}")
    write_parquet(fresh.select("request_id"), f"{requests}/batch={number}")
    append_snapshots(spark, resp, snapshot_table, lake.path("raw", "fixture_snapshots"))
    return merge_latest(read_parts(spark, parts, found.schema, [*done, number]))


def fixtures_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Every fixture seen in successful responses, holding its latest reported state."""
    lake = Lake.for_run(spark, "fixtures-latest-upsert")
    ensure_database(spark, lake.raw_db, lake.path("_catalog", lake.raw_db))
    parts = upsert_fixtures(spark, responses(spark, folder), lake, lake.path("cleansed", "fixtures"),
                            f"{lake.raw_db}.fixture_snapshots")
    return latest_view(parts)


def fixture_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """All known fixtures in order of kickoff date, also published as CSV files in that order."""
    lake = Lake.for_run(spark, "fixture-calendar")
    latest = latest_fixtures(responses(spark, folder)).select(
        "fixture_id", "fixture_date", "league_id", "league_season", "home_team", "away_team", "status_code")
    calendar = cut_lineage(with_position(latest, F.col("fixture_date").asc_nulls_last(), F.col("fixture_id").asc()))
    write_csv(calendar, lake.path("results", "calendar"), order_by=["position"])
    return calendar


# ---------------------------------------------------------------- reports on latest state

def fixture_league_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per league and season: fixtures, finished and unplayed counts, goals, date range."""
    latest = latest_fixtures(responses(spark, folder))
    finished = F.col("status_code") == "FT"
    scored = finished & F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull()
    return (latest.groupBy("league_id", "league_season")
            .agg(F.count(F.lit(1)).alias("fixtures"),
                 F.count_if(finished).alias("finished"),
                 F.count_if(F.col("status_code") == "NS").alias("not_started"),
                 F.coalesce(F.sum(F.when(scored, F.col("goals_home") + F.col("goals_away"))),
                            F.lit(0)).cast("bigint").alias("goals"),
                 F.min("fixture_date").alias("first_date"),
                 F.max("fixture_date").alias("last_date")))


def _team_sides(resp: DataFrame) -> DataFrame:
    """Finished, scored fixtures as two rows each: one per side, with the side's result."""
    parts = latest_parts(resp)
    fin = parts.where((F.col("s.status_code") == "FT") & F.col("s.goals_home").isNotNull()
                      & F.col("s.goals_away").isNotNull())
    sides = F.explode(F.array(
        F.struct(F.col("s.home_team_id").alias("team_id"), F.col("s.home_team").alias("team_name"),
                 F.col("s.goals_home").alias("gf"), F.col("s.goals_away").alias("ga")),
        F.struct(F.col("s.away_team_id").alias("team_id"), F.col("s.away_team").alias("team_name"),
                 F.col("s.goals_away").alias("gf"), F.col("s.goals_home").alias("ga"))))
    return (fin.select("fixture_id", F.col("s.league_id").alias("league_id"),
                       F.col("s.league_season").alias("league_season"),
                       F.col("s.kickoff_epoch").alias("kickoff_epoch"), sides.alias("side"))
            .select("fixture_id", "league_id", "league_season", "kickoff_epoch", "side.*")
            .where(F.col("team_id").isNotNull()))


def fixture_team_table(spark: SparkSession, folder: str) -> DataFrame:
    """League table per league and season: played, won, drawn, lost, goals and points."""
    sides = _team_sides(responses(spark, folder))
    win, draw, loss = F.col("gf") > F.col("ga"), F.col("gf") == F.col("ga"), F.col("gf") < F.col("ga")
    return (sides.groupBy("league_id", "league_season", "team_id")
            .agg(F.max("team_name").alias("team_name"), F.count(F.lit(1)).alias("played"),
                 F.count_if(win).alias("wins"), F.count_if(draw).alias("draws"),
                 F.count_if(loss).alias("losses"), F.sum("gf").alias("goals_for"),
                 F.sum("ga").alias("goals_against"))
            .withColumn("points", (F.col("wins") * 3 + F.col("draws")).cast("bigint")))


def fixture_team_form(spark: SparkSession, folder: str, last: int = 5) -> DataFrame:
    """Each team's last five finished results per league and season, most recent first."""
    sides = _team_sides(responses(spark, folder)).where(F.col("kickoff_epoch").isNotNull())
    letter = F.when(F.col("gf") > F.col("ga"), "W").when(F.col("gf") == F.col("ga"), "D").otherwise("L")
    w = Window.partitionBy("league_id", "league_season", "team_id").orderBy(
        F.col("kickoff_epoch").desc(), F.col("fixture_id").desc())
    recent = (sides.withColumn("n", F.row_number().over(w)).where(F.col("n") <= last)
              .withColumn("letter", letter))
    ordered = F.array_sort(F.collect_list(F.struct("n", "letter", "fixture_id", "kickoff_epoch")))
    return (recent.groupBy("league_id", "league_season", "team_id")
            .agg(ordered.alias("r"))
            .select("league_id", "league_season", "team_id",
                    F.array_join(F.transform("r", lambda x: x["letter"]), "").alias("form"),
                    F.aggregate(F.transform("r", lambda x: F.when(x["letter"] == "W", 3)
                                            .when(x["letter"] == "D", 1).otherwise(0)),
                                F.lit(0), lambda a, b: a + b).cast("bigint").alias("form_points"),
                    F.col("r")[0]["fixture_id"].alias("last_fixture_id"),
                    F.timestamp_seconds(F.col("r")[0]["kickoff_epoch"]).alias("last_kickoff")))


def fixture_referee_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per league, season and referee: finished fixtures, goals and the home-win share.

    Over the latest state of each fixture: finished means status 'FT' with both
    goals known; a fixture without a referee counts under a NULL referee.
    """
    parts = latest_parts(responses(spark, folder))
    done = parts.where((F.col("s.status_code") == "FT") & F.col("s.goals_home").isNotNull()
                       & F.col("s.goals_away").isNotNull())
    home_win = F.col("s.goals_home") > F.col("s.goals_away")
    return (done.groupBy(F.col("s.league_id").alias("league_id"),
                         F.col("s.league_season").alias("league_season"),
                         F.col("s.referee").alias("referee"))
            .agg(F.count(F.lit(1)).alias("finished"),
                 F.sum(F.col("s.goals_home") + F.col("s.goals_away")).alias("goals"),
                 (F.count_if(home_win) / F.count(F.lit(1))).alias("home_win_share")))


START_RATING = 1500.0
RATING_STEP = 20.0


def _play(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Play through fixtures sorted by league, kickoff and id; give each league's final table."""
    league, teams = None, {}  # per team: rating, peak rating, fixtures played

    def table() -> pd.DataFrame:
        return pd.DataFrame([(league, team, *held) for team, held in teams.items()],
                            columns=["league_id", "team_id", "rating", "peak_rating", "played"])

    for batch in batches:
        for f in batch.itertuples(index=False):
            if f.league_id != league:
                if teams:
                    yield table()
                league, teams = f.league_id, {}
            home, away = (teams.setdefault(t, [START_RATING, -math.inf, 0]) for t in (f.home, f.away))
            gain = RATING_STEP * (f.result - 1 / (1 + 10 ** ((away[0] - home[0]) / 400)))
            for team, change in ((home, gain), (away, -gain)):
                team[0] += change
                team[1] = max(team[1], team[0])
                team[2] += 1
    if teams:
        yield table()


def team_ratings(played: DataFrame) -> DataFrame:
    """Elo ratings from ``played`` (league_id, kickoff, fixture_id, home, away, result for the home side).

    A rating depends on every earlier fixture of its league, so a league is
    played in one task. It streams through in order and only the ratings of its
    teams are held, however many fixtures it has.
    """
    ordered = played.repartition("league_id").sortWithinPartitions("league_id", "kickoff", "fixture_id")
    return ordered.mapInPandas(_play, "league_id bigint, team_id bigint, rating double, peak_rating double, played bigint")


def fixture_team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's strength in its league, from all finished fixtures played through in order."""
    s = latest_parts(responses(spark, folder)).select("fixture_id", "s.*")
    home, away = F.col("goals_home"), F.col("goals_away")
    return team_ratings(s.where((F.col("status_code") == "FT") & (F.col("home_team_id") != F.col("away_team_id"))).select(
        "league_id", F.col("kickoff_epoch").alias("kickoff"), "fixture_id", F.col("home_team_id").alias("home"),
        F.col("away_team_id").alias("away"), ((F.signum(home - away) + 1) / 2).alias("result")).dropna())


# ---------------------------------------------------------------- history and latency

def history_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per fixture and run of consecutive snapshots with an unchanged state.

    ``snapshots`` has the snapshot table's columns. A fixture listed twice in
    one response counts by its later element. Runs are found with a running
    count of state changes over the fixture's snapshots (a window per fixture,
    bounded by the responses that list it).
    """
    snaps = (snapshots.where(F.col("fixture_id").isNotNull())
             .groupBy("fixture_id", "request_id", "requested_at")
             .agg(F.max_by(F.struct(F.col("fixture_status_code").alias("status_code"),
                                    "goals_home", "goals_away"), F.col("index")).alias("st")))
    w = Window.partitionBy("fixture_id").orderBy("requested_at", "request_id")
    prev = F.lag("st").over(w)
    marked = (snaps.withColumn("changed", prev.isNull() | ~prev.eqNullSafe(F.col("st")))
              .withColumn("run", F.sum(F.col("changed").cast("int")).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    runs = (marked.groupBy("fixture_id", "run")
            .agg(F.min(F.struct("requested_at", "request_id")).alias("first"),
                 F.first("st").alias("st"), F.count(F.lit(1)).alias("snapshots")))
    rw = Window.partitionBy("fixture_id").orderBy("run")
    return (runs.withColumn("valid_to", F.lead("first.requested_at").over(rw))
            .select("fixture_id", F.col("first.request_id").alias("first_request_id"),
                    F.col("first.requested_at").alias("valid_from"), "valid_to",
                    "st.status_code", "st.goals_home", "st.goals_away", "snapshots",
                    F.col("valid_to").isNull().alias("is_current")))


def state_history(resp: DataFrame) -> DataFrame:
    """The state history over all of ``resp``."""
    return history_from_snapshots(snapshot_rows(resp))


def update_state_history(spark: SparkSession, resp: DataFrame, lake: Lake, snapshot_table: str) -> DataFrame:
    """Append responses to the snapshot table and bring the stored history up to date.

    Only fixtures that the responses list are recomputed, from all of their
    snapshots; a state change closes the current row and opens a new one.
    Appending skips responses already there, so a repeated or interrupted run
    ends in the same table.
    """
    table = lake.path("cleansed", "fixture_history")
    snapshots = append_snapshots(spark, resp, snapshot_table, lake.path("raw", "fixture_snapshots"))
    listed = (snapshots.join(resp.select("request_id"), "request_id", "left_semi")
              .where(F.col("fixture_id").isNotNull()).select("fixture_id").distinct())
    history = history_from_snapshots(snapshots.join(listed, "fixture_id", "left_semi"))
    add_batch(history, table)
    return read_latest(spark, table, ["fixture_id"], history.schema)


def fixture_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of each fixture's status and score, one row per period of unchanged state."""
    lake = Lake.for_run(spark, "fixture-state-history")
    ensure_database(spark, lake.raw_db, lake.path("_catalog", lake.raw_db))
    return update_state_history(spark, responses(spark, folder), lake, f"{lake.raw_db}.fixture_snapshots")


def fixture_result_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long after kickoff each finished fixture's result first appears."""
    r = records(responses(spark, folder)).where(F.col("record.fixture.id").isNotNull())
    snaps = r.select(F.col("record.fixture.id").alias("fixture_id"), "requested_at", "request_id",
                     "index", F.col("record.fixture.status.code").alias("code"),
                     F.col("record.fixture.timestamp").alias("epoch"))
    finals = (snaps.where(F.col("code") == "FT").groupBy("fixture_id")
              .agg(F.min("requested_at").alias("first_final_at"),
                   F.min_by("epoch", F.struct("requested_at", "request_id", "index")).alias("epoch")))
    opens = (snaps.where(F.col("code").isNotNull() & (F.col("code") != "FT"))
             .join(finals.select("fixture_id", "first_final_at"), "fixture_id")
             .where(F.col("requested_at") < F.col("first_final_at"))
             .groupBy("fixture_id").agg(F.max("requested_at").alias("last_open_at")))
    kickoff = F.timestamp_seconds("epoch")
    return (finals.join(opens, "fixture_id", "left")
            .select("fixture_id", kickoff.alias("kickoff"), "first_final_at", "last_open_at",
                    ((F.unix_micros("first_final_at") - F.unix_micros(kickoff)) / 3.6e9)
                    .alias("hours_to_final")))


# ---------------------------------------------------------------- audit and types

def fetch_audit(resp: DataFrame) -> DataFrame:
    """Every recorded call classed by outcome, with its record count and latest-ok flag."""
    n = record_count("body")
    outcome = (F.when(F.col("http_status").isNull(), "transport_error")
               .when(F.col("http_status") != 200, "http_error")
               .when(n.isNull(), "no_response")
               .when(n == 0, "empty").otherwise("ok"))
    classed = resp.select("request_id", "league", "season", "attempt", "requested_at",
                          "http_status", outcome.alias("outcome"),
                          F.when(F.col("http_status") == 200, n).cast("bigint").alias("records"))
    latest_ok = (classed.where(F.col("outcome") == "ok").groupBy("league", "season")
                 .agg(F.max_by("request_id", F.struct("requested_at", "request_id"))
                      .alias("request_id"))
                 .select("request_id", F.lit(True).alias("is_latest_ok")))
    return (classed.join(latest_ok, "request_id", "left")
            .withColumn("is_latest_ok", F.coalesce("is_latest_ok", F.lit(False))))


def fixture_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_audit(responses(spark, folder))


def fixture_mixed_type_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Home goals as a struct with one field per JSON type seen (e.g. long and string)."""
    resp = responses(spark, folder).where(F.col("http_status") == 200)
    parsed = resp.select("request_id", F.from_json("body", RAW_GOALS_BODY_SCHEMA).alias("b"))
    r = unwrap(parsed.select("request_id", F.col("b.response").alias("response")), "response",
               keep=["request_id"], index="index", record="record")
    rows = r.select("request_id", F.col("index").cast("bigint").alias("index"),
                    F.col("record.fixture.id").alias("fixture_id"),
                    F.col("record.goals.home").alias("goals_home"))
    return resolve_choice(rows, ["goals_home"])


# ---------------------------------------------------------------- export

EXPORT_KEY = ["league", "season"]


def latest_ok_responses(resp: DataFrame) -> DataFrame:
    """Per league and season, the latest 200 response with a non-empty ``response`` array."""
    ok = resp.where(F.col("http_status") == 200)
    latest = (ok.where(record_count("body") > 0).groupBy(*EXPORT_KEY)
              .agg(F.max(F.struct("requested_at", "request_id")).alias("r")).select("r.request_id"))
    return (ok.join(latest, "request_id", "left_semi")  # bodies never pass through the aggregate
            .select(*EXPORT_KEY, "request_id", "requested_at", "http_status", "body"))


def export_rows(latest: DataFrame) -> DataFrame:
    """Flattened records with ``index`` (source position) and ``position`` (1-based, by date).

    Leaves are joined with ``_``; two leaves that collide after joining are an
    error naming both. Arrays become compact JSON text; goals become bigint.
    """
    r = records(latest, keep=EXPORT_KEY)
    flat = flatten(r.select(*EXPORT_KEY, F.col("index").cast("bigint").alias("index"),
                            F.col("record")), sep=".", columns=["record"], arrays_as_json=True)
    flat = flat.toDF(*[c[len("record."):] if c.startswith("record.") else c for c in flat.columns])
    flat = rename_columns(flat)
    flat = (flat.withColumn("goals_home", goals(F.col("goals_home")))
            .withColumn("goals_away", goals(F.col("goals_away"))))
    w = Window.partitionBy(*EXPORT_KEY).orderBy(F.col("fixture_date").asc_nulls_last(),
                                                F.col("index"))
    ranked = flat.withColumn("position", F.row_number().over(w).cast("bigint"))
    rest = [c for c in flat.columns if c not in (*EXPORT_KEY, "index")]
    return ranked.select(*EXPORT_KEY, "position", "index", *rest)


def export_fixtures(spark: SparkSession, resp: DataFrame, lake: Lake) -> DataFrame:
    """Keep the chosen bodies in the raw zone, then write one ordered CSV per league and season.

    The CSV has a header and an unnamed leading index column; a rerun replaces it.
    """
    raw_path = lake.path("raw", "fixture_bodies")
    write_parquet(latest_ok_responses(resp), raw_path)
    rows = export_rows(read_parquet(spark, raw_path))
    write_csv(rows, lake.path("results", "fixtures"), order_by=["position"], index_col="index",
              partition_by=EXPORT_KEY)
    return rows


def fixtures_export(spark: SparkSession, folder: str) -> DataFrame:
    """The latest successful response of each league and season as an ordered CSV."""
    lake = Lake.for_run(spark, "fixtures-export")
    return export_fixtures(spark, responses(spark, folder), lake)


def fixture_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that the fixture API has returned, with its JSON types and when each was seen."""
    found = field_types(responses(spark, folder).where("http_status = 200"), "body", "requested_at")
    return found.select(field_path(F.col("keys")).alias("path"), "json_type", "value_count", F.col("document_count").alias("response_count"),
                        "first_seen_at", "last_seen_at")


def extract_pages(spark: SparkSession, requests: DataFrame, lake: Lake, source: str = "paged_api", **options: str) -> DataFrame:
    """All fixtures of a table of (league, season) requests, from an API that answers in pages.

    ``source`` is a registered data source like ``PagedApi``. Pages are kept as they
    came in the raw zone and parsed from there. ``index`` is a record's place in
    its whole list, from 0.
    """
    wanted = [r.asDict() for r in requests.select("league", "season").distinct().sort("league", "season").collect()]
    raw = lake.path("raw", "fixture_pages")
    write_parquet(spark.read.format(source).options(requests=json.dumps(wanted), **options).load(), raw)
    pages = read_parquet(spark, raw).select(
        *(F.col("request")[c].cast("bigint").alias(c) for c in ("league", "season")), "page",
        F.from_json("body", BODY_SCHEMA)["response"].alias("records"))
    earlier = Window.partitionBy("league", "season").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pages.select("league", "season", "page", F.size("records").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    rows = pages.join(sizes.drop("n"), ["league", "season", "page"]).select("league", "season", "page", "start", F.posexplode("records").alias("at", "r"))
    return rows.select("league", "season", (F.col("start") + F.col("at")).alias("index"), "page", F.col("r.fixture.id").alias("fixture_id"),
                       F.col("r.fixture.date").alias("fixture_date"), F.col("r.teams.home.name").alias("home_team"),
                       F.col("r.teams.away.name").alias("away_team"))


def run(spark: SparkSession, requests: DataFrame, url: str, lake: Lake,
        headers: dict[str, str] | None = None, transport=None) -> DataFrame:
    """The fixtures pipeline: fetch each (league, season) request on the executors, keep
    the responses in the raw zone, then export the latest successful one of each as CSV.
    """
    fetched = fetch_json(requests, url, ["league", "season"], headers=headers,
                         transport=transport)
    raw_path = lake.path("raw", "fixture_responses")
    numbered = fetched.withColumn("request_id", F.xxhash64(F.expr("uuid()")))  # unique across runs
    write_parquet(numbered, raw_path, mode="append")
    return export_fixtures(spark, read_parquet(spark, raw_path), lake)
