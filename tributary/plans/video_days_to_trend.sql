WITH per_video AS (
  SELECT region, video_id,
         min(CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
                   AND try_strptime(substr(publish_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                  THEN publish_time END) AS first_publish,
         min(CAST(trending_date AS DATE)) AS first_trending_date
  FROM video_stats GROUP BY 1, 2
)
SELECT region, video_id, CAST(substr(first_publish, 1, 10) AS DATE) AS publish_date, first_trending_date,
       CAST(first_trending_date - CAST(substr(first_publish, 1, 10) AS DATE) AS INTEGER) AS days_to_trend
FROM per_video
