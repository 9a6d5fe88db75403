WITH newest AS (
  SELECT * FROM (SELECT *, unnest([TIMESTAMP '2025-06-29 18:30', TIMESTAMP '2025-06-30 18:30'])
    AS as_of
                 FROM processed_market)
  WHERE processed_time <= as_of AND price_change_24h IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY as_of, coin_id
    ORDER BY snapshot_time DESC, source DESC) = 1
)
SELECT as_of::DATE AS snapshot_date, coin_id, symbol, price_change_24h,
       rank() OVER (PARTITION BY as_of ORDER BY price_change_24h DESC)::INT AS rank_position,
       as_of AS updated_at
FROM newest WHERE price_change_24h > 0 QUALIFY rank_position <= 10
