WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT COALESCE(
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%m/%d/%Y %H:%M') END) AS s,
         COALESCE(
           CASE WHEN regexp_full_match(trim(lpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(trim(lpep_dropoff_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_dropoff_datetime), '%m/%d/%Y %H:%M') END) AS e
  FROM lines
), trips AS (SELECT s, e FROM typed WHERE s IS NOT NULL AND e IS NOT NULL AND e > s),
moments AS (
  SELECT s AS moment FROM trips
  UNION
  SELECT CAST(unnest(generate_series(CAST(s AS DATE) + 1, CAST(e - INTERVAL 1 MICROSECOND AS DATE),
                                     INTERVAL 1 DAY)) AS TIMESTAMP) AS moment
  FROM trips
), counted AS (
  SELECT m.moment, count(*) AS n FROM moments m JOIN trips t ON t.s <= m.moment AND m.moment < t.e GROUP BY m.moment
)
SELECT CAST(moment AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at
FROM counted GROUP BY CAST(moment AS DATE)
