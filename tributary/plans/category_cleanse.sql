WITH latest AS (
  SELECT file_name, arg_max(document, landed_at) AS document FROM category_documents GROUP BY file_name
), items AS (
  SELECT lower(regexp_extract(file_name, '([A-Za-z]{2})_category_id\.json$', 1)) AS region,
         unnest(CAST(json_extract(document, '$.items') AS JSON[])) AS item
  FROM latest
)
SELECT region, json_extract_string(item, '$.kind') AS kind, json_extract_string(item, '$.etag') AS etag,
       json_extract_string(item, '$.id') AS id, json_extract_string(item, '$.snippet.title') AS snippet_title,
       CAST(json_extract(item, '$.snippet.assignable') AS BOOLEAN) AS snippet_assignable,
       json_extract_string(item, '$.snippet.channelId') AS snippet_channelId
FROM items
