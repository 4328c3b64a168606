WITH lines AS (
  SELECT DISTINCT * FROM green_trips WHERE starts_with(source_file, 'data/raw/green/')
)
SELECT CASE WHEN regexp_full_match(trim(vendorid), '[+-]?[0-9]+') THEN TRY_CAST(trim(vendorid) AS BIGINT) END AS vendorid,
       CAST(count(*) AS BIGINT) AS trips,
       count(*) FILTER (WHERE lower(trim(store_and_fwd_flag)) = 'y') / count(store_and_fwd_flag) AS flagged_share
FROM lines GROUP BY 1
