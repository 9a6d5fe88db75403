SELECT coin_id, symbol, name, price, market_cap, volume, price_change_24h, price_change_7d,
       snapshot_time,
       rank() OVER (ORDER BY market_cap DESC NULLS FIRST) AS market_cap_rank,
       rank() OVER (ORDER BY price_change_24h DESC NULLS FIRST) AS gainer_rank,
       dense_rank() OVER (ORDER BY volume DESC NULLS FIRST) AS volume_rank
FROM (${analytics.latest_snapshots})
