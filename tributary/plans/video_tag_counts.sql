WITH tags AS (
  SELECT DISTINCT region, video_id, unnest(list_filter(
           list_transform(string_split(tags, '|'), lambda t: lower(regexp_replace(t, '^[\s"]+|[\s"]+$', '', 'g'))),
           lambda t: t <> '' AND t <> '[none]')) AS tag
  FROM video_stats
), counts AS (
  SELECT region, tag, CAST(count(*) AS BIGINT) AS videos FROM tags GROUP BY region, tag
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY videos DESC) AS INTEGER) AS rank FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
