SELECT api_name, period_start, count(*) AS calls,
       count(*) FILTER (status = 'failed') AS failed_calls,
       max(duration) AS max_duration, failed_calls >= 3 AND 2 * failed_calls > calls AS alert
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
                  AS period_start
      FROM api_request_logs)
GROUP BY api_name, period_start
