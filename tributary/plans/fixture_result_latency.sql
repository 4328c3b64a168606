WITH ok AS (
  SELECT * FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.response') = 'ARRAY'
), lists AS (
  SELECT request_id, requested_at, league, season, CAST(json_extract(body, '$.response') AS JSON[]) AS l FROM ok
), recs AS (
  SELECT request_id, requested_at, league, season, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS idx FROM lists
), snaps AS (
  SELECT TRY_CAST(json_extract_string(rec, '$.fixture.id') AS BIGINT) AS fixture_id, request_id, requested_at, idx,
         json_extract_string(rec, '$.fixture.status.code') AS code,
         TRY_CAST(json_extract_string(rec, '$.fixture.timestamp') AS BIGINT) AS epoch
  FROM recs
), finals AS (
  SELECT fixture_id, min(requested_at) AS first_final_at, arg_min(epoch, (requested_at, request_id, idx)) AS epoch
  FROM snaps WHERE code = 'FT' AND fixture_id IS NOT NULL GROUP BY fixture_id
), opens AS (
  SELECT s.fixture_id, max(s.requested_at) AS last_open_at
  FROM snaps s JOIN finals f ON s.fixture_id = f.fixture_id
  WHERE s.code IS NOT NULL AND s.code <> 'FT' AND s.requested_at < f.first_final_at GROUP BY s.fixture_id
)
SELECT f.fixture_id, to_timestamp(f.epoch) AS kickoff, f.first_final_at, o.last_open_at,
       epoch_us(f.first_final_at - to_timestamp(f.epoch)) / 3.6e9 AS hours_to_final
FROM finals f LEFT JOIN opens o USING (fixture_id)
