SELECT run_time::DATE AS snapshot_date, count(*)::INT AS total_runs,
       count_if(status = 'success')::INT AS successful_runs,
       count_if(status = 'failed')::INT AS failed_runs,
       ${analytics.mean_seconds} AS avg_execution_time,
       sum(COLUMNS('^rows_.*'))::BIGINT AS "total_\0"
FROM etl_run_logs WHERE run_time >= TIMESTAMP '2025-06-30 18:30' - INTERVAL 30 DAY
GROUP BY snapshot_date
