SELECT count(*) AS negative_values FROM processed_market WHERE least(price, market_cap, volume) < 0
