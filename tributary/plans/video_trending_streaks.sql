WITH days AS (
  SELECT DISTINCT region, video_id, CAST(trending_date AS DATE) AS d FROM video_stats
), runs AS (
  SELECT region, video_id, d - CAST(row_number() OVER (PARTITION BY region, video_id ORDER BY d) AS INTEGER) AS run, d
  FROM days
), lens AS (
  SELECT region, video_id, run, count(*) AS length, min(d) AS start FROM runs GROUP BY 1, 2, 3
)
SELECT region, video_id, CAST(count(*) AS INTEGER) AS runs, CAST(max(length) AS INTEGER) AS longest_run,
       arg_min(start, (-length, start)) AS longest_run_start
FROM lens GROUP BY region, video_id
