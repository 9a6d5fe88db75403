WITH market AS (${operators.market_values}), cells AS (
  SELECT 'market' AS feed, column_name, cell
  FROM (SELECT * REPLACE ((${operators.snapshot_time_in_utc})::VARCHAR AS snapshot_time)
    FROM market_batch)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, fetched_at))))
  UNION ALL
  SELECT 'candles', column_name, cell FROM (SELECT COLUMNS(*)::VARCHAR FROM candle_batch)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, fetched_at))))
  UNION ALL
  SELECT 'sentiment', column_name, cell FROM (SELECT COLUMNS(*)::VARCHAR FROM sentiment_batch)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, fetched_at))))
), typed AS (
  SELECT *,
    CASE WHEN column_name
           SIMILAR TO 'price.*|market_cap|volume|circ.*|open|high|low|close|index_value'
         THEN isfinite(try_cast(cell AS DOUBLE)) IS TRUE END AS is_number,
    CASE WHEN column_name = 'index_value'
      THEN try_cast(try_cast(cell AS DECIMAL(38, 0)) AS SMALLINT)::DOUBLE
         WHEN column_name LIKE 'price_change%' THEN try_cast(cell AS DECIMAL(10, 4))::DOUBLE
         WHEN column_name IN ('market_cap', 'volume') AND feed = 'market'
           THEN try_cast(cell AS DECIMAL(30, 2))::DOUBLE
         WHEN column_name IN ('circulating_supply', 'volume')
           THEN try_cast(cell AS DECIMAL(30, 4))::DOUBLE
         ELSE try_cast(cell AS DECIMAL(24, 8))::DOUBLE END AS rounded
  FROM cells
), faults AS (
  SELECT feed, column_name, CASE
    WHEN is_number AND rounded IS NULL THEN 'overflow'
    WHEN (cell IS NULL OR NOT is_number)
         AND (feed <> 'market' OR column_name IN ('coin_id', 'symbol', 'price', 'snapshot_time',
           'source'))
      THEN 'not_null'
    WHEN is_number AND column_name NOT SIMILAR TO 'price_change.*|circ.*'
         AND (rounded < 0 OR column_name = 'index_value' AND rounded > 100)
      THEN 'check' END AS kind
  FROM typed
  UNION ALL
  SELECT feed, 'key', 'unique' FROM (
    SELECT 'market' AS feed, coin_id AS entity, snapshot_time AS instant, source FROM market
    UNION ALL SELECT 'candles', symbol, timestamp, source FROM candle_batch
    UNION ALL SELECT 'sentiment', '', timestamp, source FROM sentiment_batch
  ) WHERE COLUMNS(*) IS NOT NULL GROUP BY feed, entity, instant, source HAVING count(*) > 1
)
SELECT feed, kind, column_name, count(*) AS violations FROM faults WHERE kind IS NOT NULL
GROUP BY ALL
