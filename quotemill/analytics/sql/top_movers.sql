SELECT if(price_change_24h > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY side ORDER BY abs(price_change_24h) DESC, coin_id)::INT
         AS list_position,
       coin_id, symbol, price_change_24h
FROM (${analytics.ranked_movers}) WHERE price_change_24h <> 0 QUALIFY list_position <= 5
