WITH typed AS (
  SELECT CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS BIGINT) END AS pulocationid,
         CASE WHEN regexp_full_match(trim(trip_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_type) AS BIGINT) END AS trip_type,
         CASE WHEN regexp_full_match(trim(payment_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_type) AS BIGINT) END AS payment_type,
         CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(fare_amount) AS DECIMAL(28,6)) END AS fare
  FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
)
SELECT pulocationid, trip_type, payment_type, CAST(sum(fare) AS DOUBLE) AS total_fare_amount
FROM typed GROUP BY pulocationid, trip_type, payment_type
