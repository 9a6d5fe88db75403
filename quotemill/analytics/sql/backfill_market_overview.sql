WITH coin_days AS (
  SELECT coin_id, unnest(generate_series(
           min(snapshot_time)::DATE, (SELECT max(snapshot_time)::DATE FROM processed_market),
           INTERVAL 1 DAY))::DATE AS snapshot_date
  FROM processed_market GROUP BY coin_id
), closing AS (
  SELECT *, snapshot_time::DATE AS snapshot_date FROM processed_market
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
    ORDER BY snapshot_time DESC, source DESC) = 1
), totals AS (
  SELECT snapshot_date, sum(market_cap) AS cap, sum(volume) AS traded, count(*) AS coins,
         max(if(coin_id = 'bitcoin', market_cap, NULL)) AS btc_cap,
         max(if(coin_id = 'ethereum', market_cap, NULL)) AS eth_cap
  FROM coin_days ASOF JOIN closing USING (coin_id, snapshot_date) GROUP BY snapshot_date
)
SELECT snapshot_date, cap::DECIMAL(36, 2) AS total_market_cap,
       traded::DECIMAL(36, 2) AS total_volume,
       ${analytics.dominances}, coins::INT AS coin_count
FROM totals
