WITH per_video AS (
  SELECT region, video_id, min(publish_time) AS first FROM video_stats
  WHERE regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
    AND try_strptime(substr(publish_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  GROUP BY 1, 2
), per_hour AS (
  SELECT region, CAST(substr(first, 12, 2) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS videos
  FROM per_video GROUP BY 1, 2
)
SELECT region, hour, videos, videos / sum(videos) OVER (PARTITION BY region) AS share FROM per_hour
