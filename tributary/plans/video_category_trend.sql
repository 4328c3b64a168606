WITH seen AS (
  SELECT DISTINCT region, CAST(date_trunc('week', CAST(trending_date AS DATE)) AS DATE) AS week_start, category_id, video_id FROM video_stats
), totals AS (
  SELECT region, week_start, count(DISTINCT video_id) AS total FROM seen GROUP BY 1, 2
), counts AS (
  SELECT region, week_start, category_id, count(*) AS videos FROM seen GROUP BY 1, 2, 3
), keys AS (
  SELECT region, week_start, category_id FROM counts
  UNION SELECT region, CAST(week_start + 7 AS DATE), category_id FROM counts
)
SELECT k.region, k.week_start, k.category_id, coalesce(c.videos, 0) AS videos, coalesce(c.videos, 0) / t.total AS share,
       CASE WHEN pt.total IS NOT NULL THEN coalesce(p.videos, 0) / pt.total END AS prev_share,
       coalesce(c.videos, 0) / t.total - CASE WHEN pt.total IS NOT NULL THEN coalesce(p.videos, 0) / pt.total END AS share_change
FROM keys k JOIN totals t ON t.region = k.region AND t.week_start = k.week_start
LEFT JOIN totals pt ON pt.region = k.region AND pt.week_start = k.week_start - 7
LEFT JOIN counts c ON c.region = k.region AND c.week_start = k.week_start AND c.category_id IS NOT DISTINCT FROM k.category_id
LEFT JOIN counts p ON p.region = k.region AND p.week_start = k.week_start - 7 AND p.category_id IS NOT DISTINCT FROM k.category_id
