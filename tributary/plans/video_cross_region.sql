WITH per_region AS (
  SELECT video_id, region, min(CAST(trending_date AS DATE)) AS first_date FROM video_stats GROUP BY 1, 2
)
SELECT video_id, list_sort(list(region)) AS regions, CAST(count(*) AS INTEGER) AS region_count,
       min(first_date) AS first_trending_date, arg_min(region, (first_date, region)) AS first_region
FROM per_region GROUP BY video_id HAVING count(*) >= 2
