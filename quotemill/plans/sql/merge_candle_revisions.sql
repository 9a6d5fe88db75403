WITH ${plans.batch_rows}, ${plans.appended_rows}, newest AS (
  SELECT * FROM valid_candles
  QUALIFY row_number() OVER (PARTITION BY symbol, timestamp, source
    ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT n.* EXCLUDE (fetched_at, response_id, row_id),
       if(s.id IS NULL, 'insert', 'update') AS action, s.close AS old_close
FROM newest n LEFT JOIN processed_exchange s USING (symbol, timestamp, source)
WHERE s.id IS NULL OR (n.fetched_at > s.processed_time
  AND (n.open, n.high, n.low, n.close, n.volume) <> (s.open, s.high, s.low, s.close, s.volume))
