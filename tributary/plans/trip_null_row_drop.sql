WITH typed AS (
  SELECT source_file, line_number,
         CASE WHEN regexp_full_match(trim(trip_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_type) AS BIGINT) END AS trip_type,
         CASE WHEN regexp_full_match(trim(payment_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_type) AS BIGINT) END AS payment_type
  FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
)
SELECT * FROM typed WHERE trip_type IS NOT NULL OR payment_type IS NOT NULL
