-- Each coin's daily close, and its log return on the previous calendar day.
WITH closes AS (
  SELECT coin_id, snapshot_time::DATE AS day, last(price ORDER BY snapshot_time, source) AS close
  FROM processed_market GROUP BY ALL
)
SELECT c.*, p.close AS previous_close,
       CASE WHEN c.close > 0 AND p.close > 0 THEN ln(c.close::DOUBLE / p.close::DOUBLE) END AS r
FROM closes c LEFT JOIN closes p ON p.coin_id = c.coin_id AND p.day = c.day - 1
