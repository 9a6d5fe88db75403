WITH lists AS (
  SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS items FROM api_responses
  WHERE api_name = 'binance_ticker' AND status = 'success'
), tickers AS (
  SELECT response_id, fetched_at, (generate_subscripts(items, 1) - 1)::INT AS item_no,
         unnest(items) AS t
  FROM lists WHERE list_bool_and([json_exists(entry, '$.symbol') FOR entry IN items])
), tracked AS (
  SELECT response_id, item_no, t->>'symbol' AS symbol, try_cast(t->>'price' AS DOUBLE) AS price,
         fetched_at AS snapshot_time, 'binance' AS source
  FROM tickers WHERE (t->>'symbol') IN (SELECT pair_symbol FROM tracked_assets)
)
SELECT * FROM tracked
WHERE response_id NOT IN (SELECT response_id FROM tracked WHERE isfinite(price) IS NOT TRUE)
