WITH latest AS (
  SELECT file_name, arg_max(document, landed_at) AS document FROM category_documents GROUP BY file_name
), items AS (
  SELECT lower(regexp_extract(file_name, '([A-Za-z]{2})_category_id\.json$', 1)) AS region,
         unnest(CAST(json_extract(document, '$.items') AS JSON[])) AS item
  FROM latest
), cats AS (
  SELECT region, json_extract_string(item, '$.id') AS id, trim(json_extract_string(item, '$.snippet.title')) AS snippet_title
  FROM items
)
SELECT region, snippet_title, list_sort(list(DISTINCT id)) AS ids, CAST(count(DISTINCT id) AS INTEGER) AS id_count
FROM cats WHERE snippet_title IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
