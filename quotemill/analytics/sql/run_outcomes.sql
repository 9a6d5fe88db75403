SELECT run_id, min(run_time) AS first_logged, max(run_time) AS last_logged,
       count(*) FILTER (stage = 'load_raw') AS attempts,
       count(*) FILTER (status = 'failed') AS failed_stages,
       sum(if(stage = 'load_processed' AND status = 'success', rows_processed, 0))::BIGINT
         AS rows_loaded,
       CASE WHEN NOT bool_or(stage = 'full_pipeline' AND status = 'success') THEN 'incomplete'
            WHEN failed_stages > 0 OR attempts > 1 THEN 'troubled' ELSE 'clean' END AS outcome
FROM (SELECT DISTINCT * EXCLUDE (id) FROM etl_run_logs) GROUP BY run_id
