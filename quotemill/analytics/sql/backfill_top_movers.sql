WITH closing AS (
  SELECT *, snapshot_time::DATE AS snapshot_date,
         if(price_change_24h > 0, 'gainer', 'loser') AS side
  FROM processed_market WHERE price_change_24h IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
    ORDER BY snapshot_time DESC, source DESC) = 1
)
SELECT snapshot_date, coin_id, side,
       rank() OVER (PARTITION BY snapshot_date, side ORDER BY abs(price_change_24h) DESC)::INT
         AS rank_position,
       symbol, price, price_change_24h
FROM closing WHERE price_change_24h <> 0 QUALIFY rank_position <= 10
