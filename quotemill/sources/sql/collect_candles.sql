SELECT * FROM (${sources.parse_candles}) WHERE symbol IN (SELECT pair_symbol FROM tracked_assets)
