WITH ok AS (
  SELECT * FROM api_responses WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.response') = 'ARRAY'
), lists AS (
  SELECT request_id, CAST(json_extract(body, '$.response') AS JSON[]) AS l FROM ok
), recs AS (
  SELECT request_id, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS idx FROM lists
), typed AS (
  SELECT request_id, idx, TRY_CAST(json_extract_string(rec, '$.fixture.id') AS BIGINT) AS fixture_id,
         json_type(rec, '$.goals.home') AS t, json_extract_string(rec, '$.goals.home') AS v
  FROM recs
)
SELECT request_id, CAST(idx AS BIGINT) AS index, fixture_id,
       CASE WHEN t IN ('BIGINT', 'UBIGINT', 'VARCHAR') THEN
         {'long': CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN CAST(v AS BIGINT) END,
          'string': CASE WHEN t = 'VARCHAR' THEN v END} END AS goals_home
FROM typed
