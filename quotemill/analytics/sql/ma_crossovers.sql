WITH averaged AS (
  SELECT coin_id, snapshot_time::DATE AS snapshot_date,
         avg(avg(price)::DOUBLE) OVER (by_day ROWS 6 PRECEDING) AS ma_7d,
         avg(avg(price)::DOUBLE) OVER (by_day ROWS 29 PRECEDING) AS ma_30d
  FROM processed_market GROUP BY coin_id, snapshot_date
  WINDOW by_day AS (PARTITION BY coin_id ORDER BY snapshot_date)
  QUALIFY row_number() OVER by_day >= 30
)
SELECT coin_id, snapshot_date, if(ma_7d > ma_30d, 'up', 'down') AS direction, ma_7d, ma_30d
FROM averaged WHERE abs(ma_7d - ma_30d) > ma_30d * 1e-9
QUALIFY direction <> lag(direction) OVER (PARTITION BY coin_id ORDER BY snapshot_date)
