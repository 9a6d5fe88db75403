-- The market batch with its numbers and times read.
SELECT row_id, coin_id, symbol, name,
       [n FOR n IN [try_cast(COLUMNS('^(price.*|market_cap|volume|circulating_supply)$') AS DOUBLE)]
        IF isfinite(n)][1] AS "\0",
       ${operators.snapshot_time_in_utc} AS snapshot_time, source, fetched_at
FROM market_batch
