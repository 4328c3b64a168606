SELECT CASE WHEN regexp_full_match(trim(vendorid), '[+-]?[0-9]+') THEN TRY_CAST(trim(vendorid) AS BIGINT) END AS vendorid,
       lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       CASE WHEN regexp_full_match(trim(ratecodeid), '[+-]?[0-9]+') THEN TRY_CAST(trim(ratecodeid) AS BIGINT) END AS ratecodeid,
       CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS BIGINT) END AS pulocationid,
       CASE WHEN regexp_full_match(trim(dolocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid) AS BIGINT) END AS dolocationid,
       CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(passenger_count) AS BIGINT) END AS passenger_count,
       CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
       CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS fare_amount,
       CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(extra) AS DOUBLE) END AS extra,
       CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END AS mta_tax,
       CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END AS tip_amount,
       CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END AS tolls_amount,
       CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END AS improvement_surcharge,
       CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount,
       CASE WHEN regexp_full_match(trim(payment_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_type) AS BIGINT) END AS payment_type,
       CASE WHEN regexp_full_match(trim(trip_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_type) AS BIGINT) END AS trip_type
FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
