SELECT timestamp::DATE AS snapshot_date,
       ((2 * sum(index_value) + count(*)) // (2 * count(*)))::DECIMAL(5, 2) AS avg_index,
       ${analytics.sentiment_band} AS classification,
       min(index_value) AS min_index, max(index_value) AS max_index
FROM processed_sentiment WHERE timestamp >= TIMESTAMP '2025-06-30 18:30' - INTERVAL 90 DAY
GROUP BY snapshot_date
