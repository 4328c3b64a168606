WITH ok AS (
  SELECT * FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.response') = 'ARRAY'
), lists AS (
  SELECT request_id, requested_at, league, season, CAST(json_extract(body, '$.response') AS JSON[]) AS l FROM ok
), recs AS (
  SELECT request_id, requested_at, league, season, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS idx FROM lists
)
SELECT request_id, requested_at, CAST(idx AS BIGINT) AS index,
       TRY_CAST(json_extract_string(rec, '$.fixture.id') AS BIGINT) AS fixture_id,
       json_extract_string(rec, '$.fixture.date') AS fixture_date,
       json_extract_string(rec, '$.fixture.status.code') AS fixture_status_code,
       CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.goals.home')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.goals.home')) AS BIGINT) END AS goals_home,
       CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.goals.away')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.goals.away')) AS BIGINT) END AS goals_away,
       TRY_CAST(json_extract_string(rec, '$.league.id') AS BIGINT) AS league_id,
       TRY_CAST(json_extract_string(rec, '$.league.season') AS BIGINT) AS league_season,
       TRY_CAST(json_extract_string(rec, '$.teams.home.id') AS BIGINT) AS teams_home_id,
       TRY_CAST(json_extract_string(rec, '$.teams.away.id') AS BIGINT) AS teams_away_id
FROM recs
