SELECT * EXCLUDE (id, created_at), TIMESTAMP '2025-07-01 14:30' AS processed_time
FROM raw_coin_market ANTI JOIN processed_market USING (coin_id, snapshot_time, source)
WHERE price >= 0 AND market_cap >= 0 AND volume >= 0
QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_time, source ORDER BY created_at, id) = 1
