WITH ok AS (
  SELECT * FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.response') = 'ARRAY'
    AND json_array_length(body, '$.response') > 0
), latest AS (
  SELECT league, season, arg_max(body, (requested_at, request_id)) AS body FROM ok GROUP BY league, season
), lists AS (
  SELECT league, season, CAST(json_extract(body, '$.response') AS JSON[]) AS l FROM latest
), recs AS (
  SELECT league, season, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS idx FROM lists
), flat AS (
  SELECT league, season, CAST(idx AS BIGINT) AS index,
         TRY_CAST(json_extract_string(rec, '$.fixture.id') AS BIGINT) AS fixture_id,
         json_extract_string(rec, '$.fixture.referee') AS fixture_referee,
         json_extract_string(rec, '$.fixture.timezone') AS fixture_timezone,
         json_extract_string(rec, '$.fixture.date') AS fixture_date,
         TRY_CAST(json_extract_string(rec, '$.fixture.timestamp') AS BIGINT) AS fixture_timestamp,
         TRY_CAST(json_extract_string(rec, '$.fixture.venue.id') AS BIGINT) AS fixture_venue_id,
         json_extract_string(rec, '$.fixture.venue.name') AS fixture_venue_name,
         json_extract_string(rec, '$.fixture.venue.city') AS fixture_venue_city,
         json_extract_string(rec, '$.fixture.status.code') AS fixture_status_code,
         TRY_CAST(json_extract_string(rec, '$.fixture.status.elapsed') AS BIGINT) AS fixture_status_elapsed,
         TRY_CAST(json_extract_string(rec, '$.league.id') AS BIGINT) AS league_id,
         TRY_CAST(json_extract_string(rec, '$.league.season') AS BIGINT) AS league_season,
         json_extract_string(rec, '$.league.round') AS league_round,
         TRY_CAST(json_extract_string(rec, '$.teams.home.id') AS BIGINT) AS teams_home_id,
         json_extract_string(rec, '$.teams.home.name') AS teams_home_name,
         TRY_CAST(json_extract_string(rec, '$.teams.away.id') AS BIGINT) AS teams_away_id,
         json_extract_string(rec, '$.teams.away.name') AS teams_away_name,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.goals.home')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.goals.home')) AS BIGINT) END AS goals_home, CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.goals.away')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.goals.away')) AS BIGINT) END AS goals_away,
         CASE WHEN json_type(rec, '$.broadcast') = 'ARRAY' THEN CAST(json_extract(rec, '$.broadcast') AS VARCHAR) END AS broadcast
  FROM recs
)
SELECT league, season,
       CAST(row_number() OVER (PARTITION BY league, season ORDER BY fixture_date ASC NULLS LAST, index) AS BIGINT) AS position,
       * EXCLUDE (league, season)
FROM flat
