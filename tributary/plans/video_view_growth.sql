WITH daily AS (
  SELECT region, video_id, CAST(trending_date AS DATE) AS trending_date, max(views) AS views
  FROM video_stats WHERE views IS NOT NULL GROUP BY 1, 2, 3
), prev AS (
  SELECT *, lag(trending_date) OVER w AS prev_date, lag(views) OVER w AS prev_views
  FROM daily WINDOW w AS (PARTITION BY region, video_id ORDER BY trending_date)
)
SELECT region, video_id, trending_date, prev_date, views, prev_views,
       CAST(trending_date - prev_date AS INTEGER) AS days_between, views - prev_views AS views_gained,
       (views - prev_views) / (trending_date - prev_date) AS views_per_day
FROM prev WHERE prev_date IS NOT NULL
