WITH days AS (
  SELECT coin_id, snapshot_time::DATE AS snapshot_date, avg(volume)::DOUBLE AS daily_volume
  FROM processed_market WHERE volume IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT d.*, avg(p.daily_volume) AS baseline_volume, count(*)::INT AS baseline_days
  FROM days d JOIN days p ON p.coin_id = d.coin_id AND d.snapshot_date - p.snapshot_date BETWEEN 1
    AND 7
  GROUP BY ALL
)
SELECT *, daily_volume / baseline_volume AS volume_ratio FROM compared
WHERE baseline_volume > 0 AND round(volume_ratio, 14) > 5
