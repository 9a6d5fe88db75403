SELECT *, TIMESTAMP '2025-07-01 14:30' AS processed_time
FROM (SELECT * REPLACE (try_cast(try_cast(index_value AS DECIMAL(38, 0)) AS INT) AS index_value)
      FROM sentiment_batch)
WHERE index_value IS NOT NULL AND timestamp IS NOT NULL
