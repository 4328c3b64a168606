WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT CASE WHEN regexp_full_match(trim(payment_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_type) AS BIGINT) END AS payment_type,
         CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END AS tip,
         CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total
  FROM lines
)
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips,
       count(*) / sum(count(*)) OVER () AS trip_share, avg(tip) AS avg_tip, avg(total) AS avg_total
FROM typed GROUP BY payment_type
