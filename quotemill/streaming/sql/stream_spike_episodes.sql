WITH spikes AS (
  SELECT *, snapshot_time > INTERVAL 2 HOUR
              + lag(snapshot_time) OVER (PARTITION BY coin_id ORDER BY snapshot_time) AS opens
  FROM processed_market WHERE abs(price_change_24h) > 50
)
SELECT coin_id, min(snapshot_time) AS started_at, max(snapshot_time) AS last_spike_at,
       count(*) AS spikes, max(abs(price_change_24h)) AS peak_abs_change
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY coin_id ORDER BY snapshot_time)
  AS episode
      FROM spikes)
GROUP BY coin_id, episode
