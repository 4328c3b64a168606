WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT CAST(landed_at AS DATE) AS landed_date, COALESCE(
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%m/%d/%Y %H:%M') END) AS t,
         CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DECIMAL(28, 6)) END AS fare
  FROM lines
), days AS (
  SELECT strftime(t, '%Y-%m') AS month, landed_date, count(*) AS new_trips, sum(fare) AS new_fares FROM typed GROUP BY 1, 2
)
SELECT month, landed_date, new_trips, CAST(new_fares AS DOUBLE) AS new_fares,
       CAST(sum(new_trips) OVER w AS BIGINT) AS trips_to_date, CAST(sum(new_fares) OVER w AS DOUBLE) AS fares_to_date
FROM days WINDOW w AS (PARTITION BY month ORDER BY landed_date)
