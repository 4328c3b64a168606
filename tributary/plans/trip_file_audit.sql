WITH per_line AS (
  SELECT source_file, line_number, count(*) AS copies, max(landed_at) AS landed_at,
         max(COALESCE(
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(lpep_pickup_datetime), '%m/%d/%Y %H:%M') END)) AS pickup
  FROM green_trips GROUP BY source_file, line_number
), per_file AS (
  SELECT source_file, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS lines,
         max(landed_at) AS landed_at, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
         nullif(regexp_extract(source_file, 'tripdata_([0-9]{4}-[0-9]{2})', 1), '') AS file_month,
         list(strftime(pickup, '%Y-%m')) AS months
  FROM per_line GROUP BY source_file
)
SELECT source_file, starts_with(source_file, 'data/raw/green/') AS is_green, row_count, lines, landed_at,
       file_month, first_pickup, last_pickup,
       CAST(len(list_filter(months, lambda m: m <> file_month)) AS BIGINT) AS out_of_month,
       CAST(floor(epoch_us(landed_at - (CAST(file_month || '-01' AS DATE) + INTERVAL 1 MONTH)) / 86400000000.0) AS INTEGER) AS days_late
FROM per_file
