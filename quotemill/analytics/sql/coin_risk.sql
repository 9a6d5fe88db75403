WITH days AS (
  SELECT *, max(close) OVER (PARTITION BY coin_id ORDER BY day) AS peak,
         max(r) FILTER (coin_id = 'bitcoin') OVER (PARTITION BY day) AS btc
  FROM (${analytics.daily_returns})
)
SELECT coin_id, count(r) AS return_days, stddev_samp(r) AS return_volatility,
       max((peak - close)::DOUBLE / nullif(peak, 0)::DOUBLE * 100) FILTER (close > 0)
         AS max_drawdown_pct,
       CASE WHEN count(r + btc) >= 7
            THEN covar_pop(r, btc) / nullif(var_pop(btc) FILTER (r IS NOT NULL), 0) END AS btc_beta
FROM days GROUP BY coin_id
