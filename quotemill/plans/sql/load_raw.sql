WITH ${plans.batch_rows}, ${plans.appended_rows}
SELECT 'market' AS feed, row_id, coin_id AS entity, snapshot_time AS event_time, source,
       price AS reading
FROM new_raw_market
UNION ALL SELECT 'candles', row_id, symbol, timestamp, source, close FROM new_raw_candles
UNION ALL SELECT 'sentiment', row_id, '', timestamp, source, index_value FROM new_raw_sentiment
