WITH deliveries AS (
  SELECT DISTINCT lower(regexp_extract(file_name, '([A-Za-z]{2})_category_id\.json$', 1)) AS region, landed_at
  FROM category_documents
), numbered AS (
  SELECT region, landed_at, dense_rank() OVER (PARTITION BY region ORDER BY landed_at) AS seq FROM deliveries
), last_seq AS (
  SELECT region, max(seq) AS last_seq FROM numbered GROUP BY region
), lists AS (
  SELECT lower(regexp_extract(file_name, '([A-Za-z]{2})_category_id\.json$', 1)) AS region, landed_at,
         CAST(json_extract(document, '$.items') AS JSON[]) AS l
  FROM category_documents
), items AS (
  SELECT region, landed_at, unnest(l) AS item, generate_subscripts(l, 1) AS pos FROM lists
), states AS (
  SELECT region, landed_at, json_extract_string(item, '$.id') AS id,
         arg_max(json_extract_string(item, '$.snippet.title'), pos) AS title,
         arg_max(CAST(json_extract(item, '$.snippet.assignable') AS BOOLEAN), pos) AS flag
  FROM items WHERE json_extract_string(item, '$.id') IS NOT NULL
  GROUP BY region, landed_at, id
), seen AS (
  SELECT s.*, n.seq FROM states s JOIN numbered n USING (region, landed_at)
), marked AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1
                   OR lag(title) OVER w IS DISTINCT FROM title OR lag(flag) OVER w IS DISTINCT FROM flag
                 THEN 1 ELSE 0 END AS starts
  FROM seen WINDOW w AS (PARTITION BY region, id ORDER BY seq)
), versioned AS (
  SELECT *, sum(starts) OVER (PARTITION BY region, id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked
), versions AS (
  SELECT region, id, version, min(seq) AS first_seq, max(seq) AS last_seen, min(landed_at) AS valid_from,
         arg_min(title, seq) AS snippet_title, arg_min(flag, seq) AS snippet_assignable
  FROM versioned GROUP BY region, id, version
), ends AS (
  SELECT v.*, CASE WHEN lead(first_seq) OVER w = last_seen + 1 THEN lead(first_seq) OVER w
                   WHEN last_seen < l.last_seq THEN last_seen + 1 END AS end_seq
  FROM versions v JOIN last_seq l USING (region) WINDOW w AS (PARTITION BY region, id ORDER BY version)
)
SELECT e.region, e.id, e.snippet_title, e.snippet_assignable, e.valid_from, n.landed_at AS valid_to,
       n.landed_at IS NULL AS is_current
FROM ends e LEFT JOIN numbered n ON e.region = n.region AND e.end_seq = n.seq
