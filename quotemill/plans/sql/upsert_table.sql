WITH runs AS (
  SELECT as_of, coin_id, snapshot_time::DATE AS snapshot_date,
         last(symbol ORDER BY snapshot_time, source) AS symbol,
         (((sum(volume) * 200)::HUGEINT + count(volume)) // (2 * count(volume)) * 0.01)::DECIMAL(30,
           2)
           AS daily_volume
  FROM (SELECT *, unnest([TIMESTAMP '2025-06-29 18:30', TIMESTAMP '2025-06-30 18:30']) AS as_of
        FROM processed_market)
  WHERE processed_time <= as_of AND snapshot_time >= as_of - INTERVAL 60 DAY
  GROUP BY as_of, coin_id, snapshot_date
)
SELECT coin_id, snapshot_date, first(symbol ORDER BY as_of) AS symbol,
       last(daily_volume ORDER BY as_of) AS daily_volume, max(as_of) AS updated_at
FROM runs GROUP BY coin_id, snapshot_date
