SELECT coin_id, symbol, price, market_cap, volume, price_change_24h, snapshot_time, source
FROM raw_coin_market WHERE price >= 0 AND market_cap >= 0 AND volume >= 0
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_time DESC, source DESC, id) = 1
