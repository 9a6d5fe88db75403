-- The candles of all usable responses, with numbers still text.
SELECT response_id, item_no, request_symbol AS symbol, c->>1 AS open, c->>2 AS high, c->>3 AS low,
       c->>4 AS close, c->>5 AS volume, epoch_ms((c->>0)::BIGINT) AS timestamp,
       'binance' AS source, fetched_at
FROM (SELECT *, (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS c
      FROM (${sources.candle_responses}) WHERE usable)
