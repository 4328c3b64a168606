SELECT source_file, line_number,
       CASE WHEN fare_amount IS NOT NULL THEN {
         'double': CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END,
         'string': CASE WHEN NOT regexp_full_match(trim(fare_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(fare_amount) END}
       END AS fare_amount
FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
