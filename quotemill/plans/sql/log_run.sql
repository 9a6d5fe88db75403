WITH ${plans.batch_rows}, ${plans.appended_rows}
SELECT 'load_raw' AS stage, 'success' AS status,
       raw_market_rows + raw_exchange_rows + raw_sentiment_rows AS rows_processed,
       0 AS rows_rejected
FROM load_counts
UNION ALL
SELECT 'load_processed', 'success',
       processed_market_rows + processed_exchange_rows + processed_sentiment_rows, rejected_rows
FROM load_counts
