WITH ok AS (
  SELECT * FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.response') = 'ARRAY'
), lists AS (
  SELECT request_id, requested_at, league, season, CAST(json_extract(body, '$.response') AS JSON[]) AS l FROM ok
), recs AS (
  SELECT request_id, requested_at, league, season, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS idx FROM lists
), snaps AS (
  SELECT TRY_CAST(json_extract_string(rec, '$.fixture.id') AS BIGINT) AS fixture_id, request_id, requested_at, idx,
         json_extract_string(rec, '$.fixture.status.code') AS status_code,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.goals.home')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.goals.home')) AS BIGINT) END AS goals_home, CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.goals.away')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.goals.away')) AS BIGINT) END AS goals_away
  FROM recs
), one AS (
  SELECT *, row_number() OVER (PARTITION BY fixture_id, request_id ORDER BY idx DESC) AS k
  FROM snaps WHERE fixture_id IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(request_id) OVER w IS NULL
                   OR lag(status_code) OVER w IS DISTINCT FROM status_code
                   OR lag(goals_home) OVER w IS DISTINCT FROM goals_home
                   OR lag(goals_away) OVER w IS DISTINCT FROM goals_away THEN 1 ELSE 0 END AS changed
  FROM one WHERE k = 1 WINDOW w AS (PARTITION BY fixture_id ORDER BY requested_at, request_id)
), runs AS (
  SELECT *, sum(changed) OVER (PARTITION BY fixture_id ORDER BY requested_at, request_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
), grouped AS (
  SELECT fixture_id, run, arg_min(request_id, (requested_at, request_id)) AS first_request_id,
         min(requested_at) AS valid_from, any_value(status_code) AS status_code,
         any_value(goals_home) AS goals_home, any_value(goals_away) AS goals_away,
         CAST(count(*) AS BIGINT) AS snapshots
  FROM runs GROUP BY fixture_id, run
)
SELECT fixture_id, first_request_id, valid_from,
       lead(valid_from) OVER (PARTITION BY fixture_id ORDER BY run) AS valid_to,
       status_code, goals_home, goals_away, snapshots,
       lead(valid_from) OVER (PARTITION BY fixture_id ORDER BY run) IS NULL AS is_current
FROM grouped
