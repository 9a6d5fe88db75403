-- Market objects as columns, with numbers still text.
SELECT response_id, item_no, item->>'id' AS coin_id,
       upper(replace(coalesce(item->>'symbol', ''), 'ß', 'ss')) AS symbol, item->>'name' AS name,
       item->>'current_price' AS price, item->>'market_cap' AS market_cap,
       item->>'total_volume' AS volume, item->>'circulating_supply' AS circulating_supply,
       item->>'price_change_percentage_24h' AS price_change_24h,
       item->>'price_change_percentage_7d_in_currency' AS price_change_7d,
       item->>'price_change_percentage_30d_in_currency' AS price_change_30d,
       fetched_at AS snapshot_time, 'coingecko' AS source
FROM (${sources.market_objects})
