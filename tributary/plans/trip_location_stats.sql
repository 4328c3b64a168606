WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS BIGINT) END AS pulocationid,
         CASE WHEN regexp_full_match(trim(payment_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_type) AS BIGINT) END AS pay,
         CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS d,
         CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS fare,
         CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END AS tip
  FROM lines
)
SELECT pulocationid, CAST(count(*) AS BIGINT) AS trips, avg(d) AS avg_distance, avg(fare) AS avg_fare,
       CAST(sum(CAST(fare AS DECIMAL(28,6))) AS DOUBLE) AS total_fare,
       CAST(sum(CASE WHEN pay = 1 AND fare > 0 AND tip IS NOT NULL THEN CAST(tip AS DECIMAL(28,6)) END) AS DOUBLE)
       / CAST(sum(CASE WHEN pay = 1 AND fare > 0 AND tip IS NOT NULL THEN CAST(fare AS DECIMAL(28,6)) END) AS DOUBLE)
         AS card_tip_share
FROM typed GROUP BY pulocationid
