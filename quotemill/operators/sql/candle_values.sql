-- The candle batch with its numbers read.
SELECT row_id, symbol,
       [n FOR n IN [try_cast(COLUMNS('^(open|high|low|close|volume)$') AS DOUBLE)]
        IF isfinite(n)][1] AS "\0",
       timestamp, source, fetched_at
FROM candle_batch
