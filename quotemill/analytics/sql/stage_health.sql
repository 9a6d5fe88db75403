SELECT run_time::DATE AS run_date, stage, count(*) AS total_runs,
       sum(rows_processed)::BIGINT AS total_rows, sum(rows_rejected)::BIGINT AS rejected_rows,
       ${analytics.mean_seconds} AS avg_exec_seconds,
       count_if(status = 'success')::BIGINT AS successes,
       count_if(status = 'failed')::BIGINT AS failures
FROM etl_run_logs WHERE run_time >= TIMESTAMP '2025-06-30 18:30' - INTERVAL 7 DAY GROUP BY ALL
