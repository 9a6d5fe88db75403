SELECT coin_id, grid_time, price, snapshot_time FROM (
  SELECT *, unnest(generate_series(
              date_trunc('hour', snapshot_time), snapshot_time + INTERVAL 2 HOUR, INTERVAL 1 HOUR))
                AS grid_time
  FROM processed_market)
WHERE grid_time >= snapshot_time
QUALIFY row_number() OVER (PARTITION BY coin_id, grid_time
  ORDER BY snapshot_time DESC, source DESC) = 1
