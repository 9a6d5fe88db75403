-- Common table expressions: the rows of the flat batches, as a load sees them.
market_rows AS (
  SELECT * REPLACE (${operators.snapshot_time_in_utc} AS snapshot_time), 0 AS response_id
  FROM market_batch
), candle_rows AS (SELECT *, 0 AS response_id FROM candle_batch),
sentiment_rows AS (SELECT *, 0 AS response_id FROM sentiment_batch)
