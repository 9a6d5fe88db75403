WITH lists AS (
  SELECT *, json_extract(try_cast(body AS JSON), '$.coins[*]') AS items FROM api_responses
  WHERE api_name = 'coingecko_trending' AND status = 'success'
)
SELECT response_id, item_no, entry->>'$.item.id' AS coin_id,
       upper(replace(coalesce(entry->>'$.item.symbol', ''), 'ß', 'ss')) AS symbol,
       entry->>'$.item.name' AS name,
       try_cast(regexp_extract(entry->>'$.item.market_cap_rank', '^-?\d+$') AS INT)
         AS market_cap_rank,
       fetched_at AS snapshot_time, 'coingecko' AS source
FROM (SELECT *, (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS entry
  FROM lists)
