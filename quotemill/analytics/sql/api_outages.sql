WITH numbered AS (
  SELECT *, lead(timestamp) OVER in_order AS next_call,
         count(*) FILTER (status <> 'failed') OVER in_order AS successes
  FROM api_request_logs WINDOW in_order AS (PARTITION BY api_name ORDER BY timestamp, id)
)
SELECT api_name, first(id ORDER BY timestamp, id) AS first_id, min(timestamp) AS started_at,
       max(timestamp) AS last_failed_at, last(next_call ORDER BY timestamp, id) AS recovered_at,
       count(*) AS failed_calls
FROM numbered WHERE status = 'failed' GROUP BY api_name, successes HAVING failed_calls >= 3
