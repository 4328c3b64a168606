WITH tags AS (
  SELECT DISTINCT region, video_id, unnest(list_filter(
           list_transform(string_split(tags, '|'), lambda t: lower(regexp_replace(t, '^[\s"]+|[\s"]+$', '', 'g'))),
           lambda t: t <> '' AND t <> '[none]')) AS tag
  FROM video_stats
), pairs AS (
  SELECT a.region, a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS videos
  FROM tags a JOIN tags b ON a.region = b.region AND a.video_id = b.video_id AND a.tag < b.tag
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY videos DESC) AS INTEGER) AS rank FROM pairs
)
SELECT * FROM ranked WHERE rank <= 20
