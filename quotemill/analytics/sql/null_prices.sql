SELECT count(*) - count(price) AS null_prices FROM processed_market
