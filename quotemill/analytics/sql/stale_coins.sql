SELECT coin_id, max(snapshot_time) AS last_seen,
       date_sub('hour', last_seen, TIMESTAMP '2025-06-30 18:30') AS silent_hours,
       coin_id IN (SELECT coin_id FROM tracked_assets) AS tracked
FROM processed_market GROUP BY coin_id HAVING last_seen < TIMESTAMP '2025-06-30 16:30'
