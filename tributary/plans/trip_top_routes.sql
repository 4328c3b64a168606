WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS BIGINT) END AS pulocationid,
         CASE WHEN regexp_full_match(trim(dolocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid) AS BIGINT) END AS dolocationid,
         CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS fare
  FROM lines
), pairs AS (
  SELECT pulocationid, dolocationid, CAST(count(*) AS BIGINT) AS trips, avg(fare) AS avg_fare
  FROM typed WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  GROUP BY pulocationid, dolocationid
), ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank FROM pairs
)
SELECT * FROM ranked WHERE rank <= 20
