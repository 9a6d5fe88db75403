SELECT stage,
       regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1), '[0-9]+', '#', 'g')
         AS cause,
       count(*) AS failures, count(DISTINCT run_id) AS runs,
       count(*) FILTER (NOT EXISTS (
         FROM etl_run_logs s WHERE (s.run_id, s.stage) = (f.run_id, f.stage)
           AND s.status = 'success' AND s.run_time > f.run_time)) AS unresolved,
       min(run_time) AS first_seen, max(run_time) AS last_seen
FROM (SELECT DISTINCT * EXCLUDE (id) FROM etl_run_logs WHERE status = 'failed') f
GROUP BY stage, cause
