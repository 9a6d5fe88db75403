WITH moves AS (SELECT * FROM (${analytics.daily_returns}) WHERE r IS NOT NULL), lines AS (
  SELECT b.coin_id, count(*) AS pairs, regr_intercept(b.r, a.r) AS intercept,
         regr_slope(b.r, a.r) AS slope
  FROM moves a JOIN moves b ON b.coin_id = a.coin_id AND b.day = a.day + 1
  GROUP BY b.coin_id HAVING pairs >= 30 AND min(a.r) < max(a.r)
)
SELECT lines.*, day + 1 AS forecast_date,
       close::DOUBLE * exp(intercept + slope * r) AS forecast_close
FROM lines JOIN moves USING (coin_id) QUALIFY day = max(day) OVER (PARTITION BY coin_id)
