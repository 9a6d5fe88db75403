SELECT api_name, count(*) AS total_calls, count_if(status = 'success')::BIGINT AS successful_calls,
       count_if(status = 'failed')::BIGINT AS failed_calls,
       (((sum(duration) * 20000)::HUGEINT + 10 * count(duration)) // (20 * count(duration))
         * 0.001)::DECIMAL(10, 3) AS avg_duration_sec,
       max(duration)::DECIMAL(10, 3) AS max_duration_sec,
       ((successful_calls * 2000 + total_calls) // (2 * total_calls) * 0.1)::DECIMAL(4, 1)
         AS success_rate_pct
FROM api_request_logs WHERE timestamp >= TIMESTAMP '2025-06-30 18:30' - INTERVAL 7 DAY
GROUP BY api_name
