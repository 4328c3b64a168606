WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT COALESCE(
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%m/%d/%Y %H:%M') END) AS t,
         CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS BIGINT) END AS pulocationid,
         CASE WHEN regexp_full_match(trim(dolocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid) AS BIGINT) END AS dolocationid
  FROM lines
), counts AS (
  SELECT CAST(hour(t) AS INTEGER) AS hour, pulocationid, dolocationid, CAST(count(*) AS BIGINT) AS trips
  FROM typed WHERE t IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY hour ORDER BY trips DESC) AS INTEGER) AS rank FROM counts
)
SELECT hour, pulocationid, dolocationid, p.zone AS pickup_zone, p.borough AS pickup_borough, d.zone AS dropoff_zone,
       d.borough AS dropoff_borough, trips, rank
FROM ranked LEFT JOIN taxi_zones p ON pulocationid = p.location_id LEFT JOIN taxi_zones d ON dolocationid = d.location_id
WHERE rank <= 20
