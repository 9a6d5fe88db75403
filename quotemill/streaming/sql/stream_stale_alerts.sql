SELECT coin_id, snapshot_time AS silent_since,
       lead(snapshot_time) OVER (PARTITION BY coin_id ORDER BY snapshot_time) AS resumed_at
FROM (SELECT DISTINCT coin_id, snapshot_time FROM raw_coin_market)
QUALIFY coalesce(resumed_at, TIMESTAMP '2025-06-30 18:30') > silent_since + INTERVAL 2 HOUR
