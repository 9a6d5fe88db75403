-- Every coin's correlation with each other coin among the hundred largest.
WITH moves AS (SELECT * FROM (${analytics.daily_returns}) WHERE r IS NOT NULL), leaders AS (
  SELECT coin_id FROM (${analytics.latest_snapshots}) WHERE market_cap IS NOT NULL
  ORDER BY market_cap DESC, coin_id LIMIT 100
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS common_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation,
       a.coin_id IN (FROM leaders) AS both_lead
FROM moves a JOIN moves b ON a.day = b.day AND a.coin_id <> b.coin_id
WHERE b.coin_id IN (FROM leaders) GROUP BY a.coin_id, b.coin_id HAVING common_days >= 30
