SELECT coin_id, snapshot_time::DATE AS snapshot_date,
       first(price ORDER BY snapshot_time, source) AS open_price,
       last(price ORDER BY snapshot_time, source) AS close_price,
       max(price) AS high_price, min(price) AS low_price, ${analytics.mean_price} AS avg_price,
       count(*) AS snapshots
FROM processed_market GROUP BY ALL
