SELECT *, (epoch_us(first_after) - epoch_us(last_before) - 1) // 3600000000 AS missing_candles
FROM (
  SELECT symbol, source, lag(timestamp) OVER (PARTITION BY symbol, source ORDER BY timestamp)
    AS last_before,
         timestamp AS first_after
  FROM processed_exchange)
WHERE missing_candles > 0
