-- One row per batch row and rule, saying whether the row breaks it.
WITH tested AS (
  SELECT 'market' AS feed, row_id, fetched_at, [
    ('null_coin_id', 'Null values in ''coin_id''', coin_id IS NULL),
    ('null_symbol', 'Null values in ''symbol''', symbol IS NULL),
    ('null_price', 'Null values in ''price''', price IS NULL),
    ('null_market_cap', 'Null values in ''market_cap''', market_cap IS NULL),
    ('null_volume', 'Null values in ''volume''', volume IS NULL),
    ('negative_price', 'Negative values in ''price''', price < 0),
    ('negative_market_cap', 'Negative values in ''market_cap''', market_cap < 0),
    ('negative_volume', 'Negative values in ''volume''', volume < 0)] AS rules
  FROM (${operators.market_values})
  UNION ALL
  SELECT 'candles', row_id, fetched_at, [
    ('invalid_open', 'Invalid values in ''open''', coalesce(open, -1) < 0),
    ('invalid_high', 'Invalid values in ''high''', coalesce(high, -1) < 0),
    ('invalid_low', 'Invalid values in ''low''', coalesce(low, -1) < 0),
    ('invalid_close', 'Invalid values in ''close''', coalesce(close, -1) < 0),
    ('invalid_volume', 'Invalid values in ''volume''', coalesce(volume, -1) < 0),
    ('ohlc_integrity', 'OHLC integrity violations', high < low OR close NOT BETWEEN low AND high)]
  FROM (${operators.candle_values})
  UNION ALL
  SELECT 'sentiment', row_id, fetched_at, [
    ('invalid_index_value', 'Invalid index_value (must be 0-100)',
     (try_cast(index_value AS DOUBLE) BETWEEN 0 AND 100) IS NOT TRUE)]
  FROM sentiment_batch
)
SELECT feed, row_id, fetched_at, rule_no, rule[1] AS name, rule[2] AS label,
       rule[3] IS TRUE AS broken
FROM (SELECT *, generate_subscripts(rules, 1) AS rule_no, unnest(rules) AS rule FROM tested)
