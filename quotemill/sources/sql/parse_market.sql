SELECT response_id, item_no, coin_id, symbol, name,
       [n FOR n IN [try_cast(COLUMNS('^(price.*|market_cap|volume|circulating_supply)$') AS DOUBLE)]
        IF isfinite(n)][1] AS "\0",
       snapshot_time, source
FROM (${sources.market_items})
