WITH rows AS (
  SELECT DISTINCT region, CAST(trending_date AS DATE) AS trending_date, category_id, video_id FROM video_stats
), per_cat AS (
  SELECT region, trending_date, category_id, CAST(count(*) AS BIGINT) AS videos FROM rows GROUP BY 1, 2, 3
), per_day AS (
  SELECT region, trending_date, count(DISTINCT video_id) AS n FROM rows GROUP BY 1, 2
)
SELECT c.region, c.trending_date, c.category_id, c.videos, c.videos / d.n AS share
FROM per_cat c JOIN per_day d USING (region, trending_date)
