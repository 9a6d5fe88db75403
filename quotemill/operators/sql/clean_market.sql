SELECT * EXCLUDE (fetched_at), TIMESTAMP '2025-07-01 14:30' AS processed_time
FROM (${operators.market_values})
WHERE coin_id IS NOT NULL AND price IS NOT NULL AND market_cap IS NOT NULL
