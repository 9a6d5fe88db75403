WITH ${plans.response_rows}, ${plans.appended_rows},
market AS (SELECT * FROM processed_market UNION ALL BY NAME SELECT * FROM new_market),
raw AS (SELECT * FROM raw_coin_market UNION ALL BY NAME SELECT * FROM new_raw_market),
newest AS (
  SELECT * FROM market
  QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_time DESC, source DESC) = 1
)
SELECT *, (SELECT count(*)::INT FROM newest) AS coin_count,
       (SELECT sum(market_cap)::DECIMAL(36, 2) FROM newest) AS total_market_cap,
       (SELECT count(*) = count(DISTINCT (coin_id, snapshot_time, source)) FROM raw)
         AND NOT EXISTS (FROM market WHERE least(price, market_cap, volume) < 0) AS quality_passed
FROM load_counts
