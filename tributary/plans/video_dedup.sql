SELECT *, CAST(count(*) AS BIGINT) AS copies FROM video_stats GROUP BY ALL
