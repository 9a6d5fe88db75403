SELECT row_number() OVER (ORDER BY market_cap DESC NULLS FIRST, coin_id)::INT AS list_position,
       coin_id, coin_name, symbol, latest_price, price_change_24h, market_cap, rolling_avg_7d,
       (price_change_24h > 0) IS TRUE AS is_up
FROM (${analytics.coin_summary}) WHERE snapshot_date = DATE '2025-06-30' QUALIFY list_position <= 12
