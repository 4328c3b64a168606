WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT COALESCE(
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%m/%d/%Y %H:%M') END) AS t,
         CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS d
  FROM lines
)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS trips, avg(d) AS avg_distance
FROM typed WHERE t IS NOT NULL GROUP BY 1, 2
