WITH lines AS (SELECT DISTINCT * FROM video_stats)
SELECT region, category_id, CAST(count(DISTINCT video_id) AS BIGINT) AS videos,
       CASE WHEN sum(views) FILTER (WHERE likes IS NOT NULL AND views IS NOT NULL) <> 0
            THEN sum(likes) FILTER (WHERE likes IS NOT NULL AND views IS NOT NULL)
                 / sum(views) FILTER (WHERE likes IS NOT NULL AND views IS NOT NULL) END AS like_rate,
       CASE WHEN sum(views) FILTER (WHERE comment_count IS NOT NULL AND views IS NOT NULL) <> 0
            THEN sum(comment_count) FILTER (WHERE comment_count IS NOT NULL AND views IS NOT NULL)
                 / sum(views) FILTER (WHERE comment_count IS NOT NULL AND views IS NOT NULL) END AS comment_rate
FROM lines GROUP BY region, category_id
