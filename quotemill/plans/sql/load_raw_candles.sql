WITH ${plans.batch_rows}, ${plans.appended_rows}
SELECT row_id AS id, * EXCLUDE (fetched_at, response_id, row_id),
       TIMESTAMP '2025-07-01 14:30' AS created_at
FROM new_raw_candles
