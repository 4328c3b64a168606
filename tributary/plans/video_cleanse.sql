SELECT video_id, CAST(trending_date AS DATE) AS trending_date, title, channel_title, category_id,
       CAST(strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) AS publish_time,
       tags, views, likes, dislikes, comment_count, comments_disabled, ratings_disabled,
       video_error_or_removed, description, region
FROM video_stats WHERE region IN ('ca', 'gb', 'us')
