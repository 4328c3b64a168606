WITH latest AS (
  SELECT file_name, arg_max(document, landed_at) AS document FROM category_documents GROUP BY file_name
), items AS (
  SELECT lower(regexp_extract(file_name, '([A-Za-z]{2})_category_id\.json$', 1)) AS region,
         unnest(CAST(json_extract(document, '$.items') AS JSON[])) AS item
  FROM latest
), cats AS (
  SELECT region, CAST(json_extract_string(item, '$.id') AS BIGINT) AS category_id,
         json_extract_string(item, '$.snippet.title') AS snippet_title
  FROM items WHERE regexp_full_match(json_extract_string(item, '$.id'), '[+-]?[0-9]+')
), joined AS (
  SELECT v.region, v.category_id, c.snippet_title, v.video_id, v.views, v.likes
  FROM video_stats v JOIN cats c ON v.region = c.region AND v.category_id = c.category_id
  WHERE v.region IN ('ca', 'gb', 'us')
)
SELECT region, category_id, min(snippet_title) AS snippet_title, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT video_id) AS BIGINT) AS videos, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(likes) AS BIGINT) AS total_likes
FROM joined GROUP BY region, category_id
