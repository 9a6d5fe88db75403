WITH RECURSIVE steps AS MATERIALIZED (
  SELECT symbol, source, timestamp, close::DOUBLE AS level, row_number() OVER series AS n,
         coalesce(close - lag(close) OVER series, 0)::DOUBLE AS move
  FROM processed_exchange WINDOW series AS (PARTITION BY symbol, source ORDER BY timestamp)
), walk AS (
  SELECT symbol, source, timestamp, n, level AS ema_7, level AS ema_30,
         0::DOUBLE AS gain, 0::DOUBLE AS loss
  FROM steps WHERE n = 1
  UNION ALL
  SELECT s.symbol, s.source, s.timestamp, s.n, (2 * level + 6 * ema_7) / 8,
         (2 * level + 29 * ema_30) / 31,
         (if(s.n <= 15, 14, 13) * gain + greatest(move, 0)) / 14,
         (if(s.n <= 15, 14, 13) * loss + greatest(-move, 0)) / 14
  FROM walk w JOIN steps s ON s.symbol = w.symbol AND s.source = w.source AND s.n = w.n + 1
)
SELECT symbol, source, timestamp, ema_7, ema_30,
       if(n >= 15, 100 * gain / nullif(gain + loss, 0), NULL) AS rsi_14
FROM walk
