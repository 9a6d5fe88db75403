-- Common table expressions: which of the incoming rows are valid, and which each layer takes.
valid_market AS (
  SELECT coin_id, symbol, name, try_cast(price AS DECIMAL(24, 8)) AS price,
         try_cast(COLUMNS('^(market_cap|volume)$') AS DECIMAL(30, 2)) AS "\0",
         try_cast(circulating_supply AS DECIMAL(30, 4)) AS circulating_supply,
         try_cast(COLUMNS('^price_change.*') AS DECIMAL(10, 4)) AS "\0",
         snapshot_time, source, fetched_at, response_id, row_id
  FROM market_rows m
  WHERE COLUMNS('^(coin_id|symbol|snapshot_time|source)$') IS NOT NULL
    AND try_cast(m.price AS DOUBLE) >= 0 AND try_cast(m.price AS DECIMAL(24, 8)) IS NOT NULL
    AND list_bool_and([
      (try_cast(v AS DOUBLE) >= 0 AND try_cast(v AS DECIMAL(30, 2)) IS NOT NULL) IS TRUE
      FOR v IN [m.market_cap, m.volume]])
    AND (isfinite(try_cast(m.circulating_supply AS DOUBLE)) IS NOT TRUE
         OR try_cast(m.circulating_supply AS DECIMAL(30, 4)) IS NOT NULL)
    AND list_bool_and([
      isfinite(try_cast(v AS DOUBLE)) IS NOT TRUE OR try_cast(v AS DECIMAL(10, 4)) IS NOT NULL
      FOR v IN [m.price_change_24h, m.price_change_7d, m.price_change_30d]])
), valid_candles AS (
  SELECT * FROM (
    SELECT symbol, try_cast(COLUMNS('^(open|high|low|close)$') AS DECIMAL(24, 8)) AS "\0",
           try_cast(volume AS DECIMAL(30, 4)) AS volume, timestamp, source,
           fetched_at, response_id, row_id
    FROM candle_rows c
    WHERE try_cast(COLUMNS('^(open|high|low|close|volume)$') AS DOUBLE) >= 0
      AND try_cast(c.close AS DOUBLE) BETWEEN try_cast(c.low AS DOUBLE)
        AND try_cast(c.high AS DOUBLE)
  ) WHERE COLUMNS(*) IS NOT NULL
), valid_sentiment AS (
  SELECT try_cast(index_value AS DECIMAL(3, 0))::SMALLINT AS index_value, classification, timestamp,
         source, fetched_at, response_id, row_id
  FROM sentiment_rows s
  WHERE COLUMNS(*) IS NOT NULL AND try_cast(s.index_value AS DOUBLE) BETWEEN 0 AND 100
), new_raw_market AS (
  SELECT * FROM valid_market ANTI JOIN raw_coin_market USING (coin_id, snapshot_time, source)
  QUALIFY rank() OVER (PARTITION BY coin_id, snapshot_time, source
    ORDER BY fetched_at, response_id) = 1
), new_raw_candles AS (
  SELECT * FROM valid_candles
  QUALIFY rank() OVER (PARTITION BY symbol, timestamp, source ORDER BY fetched_at, response_id) = 1
), new_raw_sentiment AS (
  SELECT * FROM valid_sentiment
  QUALIFY rank() OVER (PARTITION BY timestamp, source ORDER BY fetched_at, response_id) = 1
), new_market AS (
  SELECT * EXCLUDE (fetched_at, response_id, row_id), TIMESTAMP '2025-07-01 14:30' AS processed_time
  FROM valid_market ANTI JOIN processed_market USING (coin_id, snapshot_time, source)
  QUALIFY row_number() OVER (
    PARTITION BY coin_id, snapshot_time, source ORDER BY fetched_at, response_id, row_id) = 1
), new_candles AS (
  SELECT * EXCLUDE (fetched_at, response_id, row_id), TIMESTAMP '2025-07-01 14:30' AS processed_time
  FROM valid_candles ANTI JOIN processed_exchange USING (symbol, timestamp, source)
  QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp, source ORDER BY fetched_at, response_id, row_id) = 1
), new_sentiment AS (
  SELECT * EXCLUDE (fetched_at, response_id, row_id), TIMESTAMP '2025-07-01 14:30' AS processed_time
  FROM valid_sentiment ANTI JOIN processed_sentiment USING (timestamp, source)
  QUALIFY row_number() OVER (
    PARTITION BY timestamp, source ORDER BY fetched_at, response_id, row_id) = 1
), load_counts AS (
  SELECT (SELECT count(*) FROM new_raw_market) AS raw_market_rows,
         (SELECT count(*) FROM new_raw_candles) AS raw_exchange_rows,
         (SELECT count(*) FROM new_raw_sentiment) AS raw_sentiment_rows,
         (SELECT count(*) FROM new_market) AS processed_market_rows,
         (SELECT count(*) FROM new_candles) AS processed_exchange_rows,
         (SELECT count(*) FROM new_sentiment) AS processed_sentiment_rows,
         (SELECT count(*) FROM market_rows) - (SELECT count(*) FROM valid_market)
           + (SELECT count(*) FROM candle_rows) - (SELECT count(*) FROM valid_candles)
           + (SELECT count(*) FROM sentiment_rows) - (SELECT count(*) FROM valid_sentiment)
           AS rejected_rows
)
