SELECT snapshot_date, avg_index, classification, avg_index::DOUBLE || '/100' AS index_label,
       CASE WHEN avg_index < 40 THEN 'fearful' WHEN avg_index > 60 THEN 'greedy' ELSE 'neutral' END
         AS mood
FROM (${analytics.sentiment_daily}) QUALIFY snapshot_date = max(snapshot_date) OVER ()
