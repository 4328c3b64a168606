WITH latest AS (
  SELECT file_name, arg_max(document, landed_at) AS document FROM category_documents GROUP BY file_name
), items AS (
  SELECT lower(regexp_extract(file_name, '([A-Za-z]{2})_category_id\.json$', 1)) AS region,
         unnest(CAST(json_extract(document, '$.items') AS JSON[])) AS item
  FROM latest
), ids AS (
  SELECT DISTINCT region, CAST(json_extract_string(item, '$.id') AS BIGINT) AS category_id FROM items
  WHERE regexp_full_match(json_extract_string(item, '$.id'), '[+-]?[0-9]+')
), lines AS (SELECT DISTINCT * FROM video_stats), marked AS (
  SELECT l.region, l.category_id, i.category_id IS NULL AS unmatched
  FROM lines l LEFT JOIN ids i ON l.region = i.region AND l.category_id = i.category_id
)
SELECT region, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE unmatched) AS BIGINT) AS unmatched,
       coalesce(list_sort(list(DISTINCT category_id) FILTER (WHERE unmatched AND category_id IS NOT NULL)), []) AS unmatched_ids
FROM marked GROUP BY region
