WITH lines AS (SELECT DISTINCT * FROM video_stats), peaks AS (
  SELECT region, video_id, max(views) AS peak_views FROM lines WHERE views IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY peak_views DESC) AS INTEGER) AS rank FROM peaks
)
SELECT * FROM ranked WHERE rank <= 10
