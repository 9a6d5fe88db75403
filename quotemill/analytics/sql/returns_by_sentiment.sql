WITH bands AS (
  SELECT timestamp::DATE + 1 AS day, ${analytics.sentiment_band} AS band
  FROM processed_sentiment GROUP BY day
), cases AS (
  SELECT band, day, (close - previous_close)::DOUBLE / previous_close::DOUBLE * 100 AS pct
  FROM (${analytics.daily_returns}) JOIN bands USING (day) WHERE r IS NOT NULL
)
SELECT band AS classification, count(*) AS coin_days, count(DISTINCT day) AS sentiment_days,
       count(*) FILTER (pct > 0) AS rises, avg(pct) AS mean_return_pct,
       median(pct) AS median_return_pct
FROM cases GROUP BY band
