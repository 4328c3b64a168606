SELECT arg_min(source_file, (source_file, line_number)) AS source_file,
       arg_min(line_number, (source_file, line_number)) AS line_number,
       CAST(count(*) AS BIGINT) AS occurrences,
       vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid,
       dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type
FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
GROUP BY vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid,
         dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type
