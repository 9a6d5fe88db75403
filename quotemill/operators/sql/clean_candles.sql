SELECT *, TIMESTAMP '2025-07-01 14:30' AS processed_time FROM (${operators.candle_values})
WHERE symbol IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
