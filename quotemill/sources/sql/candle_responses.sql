-- Candle responses with their elements, and whether all of those are readable.
SELECT *, coalesce(status = 'success' AND json_type(doc) = 'ARRAY' AND len(items) = len([
         c FOR c IN items
         IF json_type(c) = 'ARRAY' AND regexp_full_match(c->>0, '-?\d+')
            AND len([i FOR i IN [1, 2, 3, 4, 5] IF isfinite(try_cast(c->>i AS DOUBLE))]) = 5
       ]), false) AS usable
FROM (SELECT *, try_cast(body AS JSON) AS doc, json_extract(doc, '$[*]') AS items
      FROM api_responses WHERE api_name = 'binance_klines')
