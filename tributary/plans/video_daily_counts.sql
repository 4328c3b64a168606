WITH lines AS (
  SELECT DISTINCT source_file, line_number, region, video_id, CAST(trending_date AS DATE) AS trending_date, views
  FROM video_stats
), firsts AS (
  SELECT region, min(trending_date) AS trending_date FROM lines GROUP BY region, video_id
), new AS (
  SELECT region, trending_date, count(*) AS new_videos FROM firsts GROUP BY 1, 2
)
SELECT l.region, l.trending_date, CAST(count(DISTINCT video_id) AS BIGINT) AS videos,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(coalesce(any_value(n.new_videos), 0) AS BIGINT) AS new_videos
FROM lines l LEFT JOIN new n USING (region, trending_date)
GROUP BY l.region, l.trending_date
