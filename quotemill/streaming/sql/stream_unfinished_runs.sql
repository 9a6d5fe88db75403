SELECT DISTINCT run_id, run_time AS raw_loaded_at, run_time + INTERVAL 1 HOUR AS deadline
FROM etl_run_logs a
WHERE stage = 'load_raw' AND deadline <= TIMESTAMP '2025-06-30 18:30' AND NOT EXISTS (
  FROM etl_run_logs f
  WHERE f.run_id = a.run_id AND f.stage = 'full_pipeline' AND f.status = 'success'
    AND f.run_time BETWEEN a.run_time AND a.run_time + INTERVAL 1 HOUR)
