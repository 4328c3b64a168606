WITH lines AS (SELECT DISTINCT * FROM video_stats), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY region, video_id
                               ORDER BY trending_date DESC, source_file DESC, line_number DESC) AS n
  FROM lines
), spans AS (
  SELECT region, video_id, CAST(count(DISTINCT trending_date) AS BIGINT) AS trending_days,
         CAST(min(trending_date) AS DATE) AS first_trending_date, CAST(max(trending_date) AS DATE) AS last_trending_date
  FROM lines GROUP BY region, video_id
)
SELECT s.region, s.video_id, s.trending_days, s.first_trending_date, s.last_trending_date,
       o.views, o.likes, o.dislikes, o.comment_count, o.title, o.channel_title, o.category_id
FROM spans s JOIN ordered o ON s.region = o.region AND s.video_id = o.video_id AND o.n = 1
