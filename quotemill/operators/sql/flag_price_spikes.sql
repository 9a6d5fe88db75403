SELECT row_id, coin_id, price_change_24h, if(price_change_24h > 0, 'up', 'down') AS direction
FROM (${operators.market_values}) WHERE abs(price_change_24h) > 50
