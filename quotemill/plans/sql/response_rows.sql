-- Common table expressions: the rows of the captured responses, as a load sees them.
market_rows AS (SELECT *, item_no AS row_id, snapshot_time AS fetched_at
  FROM (${sources.market_items})),
candle_rows AS (
  SELECT *, item_no AS row_id FROM (${sources.candle_items})
  WHERE symbol IN (SELECT pair_symbol FROM tracked_assets)
), sentiment_rows AS (SELECT *, item_no AS row_id FROM (${sources.sentiment_items}))
