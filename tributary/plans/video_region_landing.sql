SELECT regexp_extract(source_file, '[^/]+$') AS file_name, line_number, video_id, trending_date,
       lower(substr(regexp_extract(source_file, '[^/]+$'), 1, 2)) AS region
FROM video_stats
