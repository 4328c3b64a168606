WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS BIGINT) END AS pulocationid,
         CASE WHEN regexp_full_match(trim(dolocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid) AS BIGINT) END AS dolocationid,
         CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DECIMAL(28,6)) END AS fare,
         CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS d
  FROM lines
)
SELECT pulocationid, dolocationid, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(fare) AS DOUBLE) AS fare_total, avg(d) AS avg_distance
FROM typed WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
