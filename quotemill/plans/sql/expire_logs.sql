WITH entries AS (
  SELECT *, logged >= TIMESTAMP '2025-06-30 18:30' - INTERVAL 90 DAY AS kept FROM (
    SELECT 'etl_run_logs' AS log_table, run_time AS logged FROM etl_run_logs
    UNION ALL SELECT 'api_request_logs', timestamp FROM api_request_logs)
)
SELECT log_table, logged::DATE AS log_date, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_deleted, min(logged) FILTER (kept) AS oldest_kept
FROM entries GROUP BY ALL
