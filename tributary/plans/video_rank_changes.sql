WITH daily AS (
  SELECT region, CAST(trending_date AS DATE) AS trending_date, video_id, max(views) AS views
  FROM video_stats WHERE views IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY region, trending_date ORDER BY views DESC) AS INTEGER) AS rank
  FROM daily
)
SELECT a.region, a.trending_date, a.video_id, a.views, a.rank, b.rank AS prev_rank,
       CAST(b.rank - a.rank AS INTEGER) AS rank_change
FROM ranked a LEFT JOIN ranked b
  ON a.region = b.region AND a.video_id = b.video_id AND b.trending_date = a.trending_date - INTERVAL 1 DAY
