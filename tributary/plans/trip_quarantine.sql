WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
), typed AS (
  SELECT *, COALESCE(CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(lpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(trim(lpep_pickup_datetime), '%m/%d/%Y %H:%M') END) AS ps, COALESCE(CASE WHEN regexp_full_match(trim(lpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(lpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(lpep_dropoff_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(trim(lpep_dropoff_datetime), '%m/%d/%Y %H:%M') END) AS pe,
         CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DECIMAL(20,6)) END AS fare,
         CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(extra) AS DECIMAL(20,6)) END AS x1,
         CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(mta_tax) AS DECIMAL(20,6)) END AS x2,
         CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tip_amount) AS DECIMAL(20,6)) END AS x3,
         CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tolls_amount) AS DECIMAL(20,6)) END AS x4,
         CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(improvement_surcharge) AS DECIMAL(20,6)) END AS x5,
         CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total_amount) AS DECIMAL(20,6)) END AS tot,
         NOT regexp_full_match(coalesce(trim(pulocationid), ''), '[+-]?[0-9]+')
           OR NOT regexp_full_match(coalesce(trim(dolocationid), ''), '[+-]?[0-9]+') AS loc_missing,
         coalesce(vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid,
                  dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                  ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type) IS NULL AS all_null
  FROM lines
), reasons AS (
  SELECT source_file, line_number, list_sort(list_filter([
           CASE WHEN fare IS NULL THEN 'fare_unusable' END,
           CASE WHEN ps IS NULL THEN 'pickup_unparsed' END,
           CASE WHEN ps IS NOT NULL AND pe IS NOT NULL AND pe < ps THEN 'dropoff_before_pickup' END,
           CASE WHEN loc_missing THEN 'location_missing' END,
           CASE WHEN all_null THEN 'all_null' END], lambda r: r IS NOT NULL)) AS reasons
  FROM typed
)
SELECT * FROM reasons WHERE len(reasons) > 0
