WITH quotes AS (
  SELECT * FROM processed_market
  JOIN (SELECT DISTINCT * FROM tracked_assets WHERE pair_symbol IS NOT NULL) USING (coin_id)
), paired AS (
  SELECT q.*, c.low, c.high, c.close, q.snapshot_time < c.timestamp + INTERVAL 1 HOUR AS is_match
  FROM quotes q ASOF LEFT JOIN (SELECT * FROM processed_exchange WHERE source = 'binance') c
    ON c.symbol = q.pair_symbol AND q.snapshot_time >= c.timestamp
)
SELECT coin_id, pair_symbol, snapshot_time::DATE AS snapshot_date, count(*) AS snapshots,
       count(*) FILTER (is_match) AS matched,
       count(*) FILTER (is_match AND (price < low OR price > high)) AS outside_range,
       max(abs(price - close)::DOUBLE / nullif(close, 0)::DOUBLE * 100) FILTER (is_match)
         AS max_gap_pct
FROM paired GROUP BY ALL
