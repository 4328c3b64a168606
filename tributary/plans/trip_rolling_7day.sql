WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS BIGINT) END AS pulocationid,
         CAST(COALESCE(
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%m/%d/%Y %H:%M') END) AS DATE) AS pickup_date
  FROM lines
), daily AS (
  SELECT pulocationid, pickup_date, CAST(count(*) AS BIGINT) AS trips
  FROM typed WHERE pulocationid IS NOT NULL AND pickup_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.pulocationid, a.pickup_date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d
FROM daily a JOIN daily b ON a.pulocationid = b.pulocationid
 AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pulocationid, a.pickup_date, a.trips
