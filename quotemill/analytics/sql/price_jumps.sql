SELECT *, (price - previous_price)::DOUBLE / previous_price::DOUBLE * 100 AS change_pct FROM (
  SELECT coin_id, source, snapshot_time, price,
         lag(snapshot_time) OVER series AS previous_time, lag(price) OVER series AS previous_price
  FROM processed_market WINDOW series AS (PARTITION BY coin_id, source ORDER BY snapshot_time))
WHERE previous_price > 0 AND 2 * abs(price - previous_price) > previous_price
