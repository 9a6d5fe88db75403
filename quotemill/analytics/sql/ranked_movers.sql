-- Each coin's last reported change, ranked among those of the same sign.
SELECT coin_id, symbol, name AS coin_name, price, price_change_24h, market_cap, volume,
       rank() OVER (PARTITION BY sign(price_change_24h) ORDER BY abs(price_change_24h) DESC)::INT
         AS rank_position,
       DATE '2025-06-30' AS snapshot_date
FROM (SELECT * FROM processed_market WHERE price_change_24h IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_time DESC, source DESC) = 1)
