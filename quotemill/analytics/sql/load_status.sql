SELECT count(*) AS rows_added, max(snapshot_time) AS latest_snapshot
FROM processed_market WHERE processed_time >= TIMESTAMP '2025-06-30 17:30'
