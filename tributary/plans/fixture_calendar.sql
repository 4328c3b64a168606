WITH ok AS (
  SELECT * FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.response') = 'ARRAY'
), lists AS (
  SELECT request_id, requested_at, league, season, CAST(json_extract(body, '$.response') AS JSON[]) AS l FROM ok
), recs AS (
  SELECT request_id, requested_at, league, season, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS idx FROM lists
), snaps AS (
  SELECT request_id, requested_at, idx,
         TRY_CAST(json_extract_string(rec, '$.fixture.id') AS BIGINT) AS fixture_id,
         TRY_CAST(json_extract_string(rec, '$.league.id') AS BIGINT) AS league_id,
         TRY_CAST(json_extract_string(rec, '$.league.season') AS BIGINT) AS league_season,
         json_extract_string(rec, '$.fixture.date') AS fixture_date,
         json_extract_string(rec, '$.fixture.status.code') AS status_code,
         TRY_CAST(json_extract_string(rec, '$.fixture.timestamp') AS BIGINT) AS kickoff_epoch,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.goals.home')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.goals.home')) AS BIGINT) END AS goals_home, CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.goals.away')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.goals.away')) AS BIGINT) END AS goals_away,
         TRY_CAST(json_extract_string(rec, '$.teams.home.id') AS BIGINT) AS home_team_id,
         json_extract_string(rec, '$.teams.home.name') AS home_team,
         TRY_CAST(json_extract_string(rec, '$.teams.away.id') AS BIGINT) AS away_team_id,
         json_extract_string(rec, '$.teams.away.name') AS away_team
  FROM recs
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY requested_at DESC, request_id DESC, idx DESC) AS n
  FROM snaps WHERE fixture_id IS NOT NULL
), seen AS (
  SELECT fixture_id, min(requested_at) AS first_seen_at, max(requested_at) AS last_seen_at,
         CAST(count(DISTINCT request_id) AS BIGINT) AS responses
  FROM snaps WHERE fixture_id IS NOT NULL GROUP BY fixture_id
), latest AS (
  SELECT o.fixture_id, league_id, league_season, fixture_date, status_code, goals_home, goals_away,
         home_team_id, home_team, away_team_id, away_team, first_seen_at, last_seen_at, responses, kickoff_epoch
  FROM ordered o JOIN seen s USING (fixture_id) WHERE n = 1
)
SELECT row_number() OVER (ORDER BY fixture_date ASC NULLS LAST, fixture_id) AS position, fixture_id, fixture_date,
       league_id, league_season, home_team, away_team, status_code
FROM latest
