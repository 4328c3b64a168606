WITH lines AS (SELECT DISTINCT * FROM video_stats), channels AS (
  SELECT region, channel_title, CAST(count(DISTINCT video_id) AS BIGINT) AS videos,
         CAST(count(*) AS BIGINT) AS trending_lines
  FROM lines GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY videos DESC) AS INTEGER) AS rank FROM channels
)
SELECT * FROM ranked WHERE rank <= 10
