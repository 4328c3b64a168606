WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT source_file, line_number,
         CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS BIGINT) END AS pulocationid,
         CASE WHEN regexp_full_match(trim(dolocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid) AS BIGINT) END AS dolocationid,
         CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS fare_amount
  FROM lines
), fares AS (
  SELECT * FROM typed WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND fare_amount IS NOT NULL
), routes AS (
  SELECT pulocationid, dolocationid, count(*) AS route_trips, median(fare_amount) AS route_median_fare FROM fares GROUP BY ALL
)
SELECT source_file, line_number, pulocationid, dolocationid, fare_amount, route_trips, route_median_fare,
       fare_amount / nullif(route_median_fare, 0) AS fare_ratio
FROM fares JOIN routes USING (pulocationid, dolocationid)
