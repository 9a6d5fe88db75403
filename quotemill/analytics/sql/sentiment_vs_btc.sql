WITH days AS (
  SELECT snapshot_date, avg_index, classification, close_price AS btc_close, ma_7d AS btc_ma7,
         lag(close_price) OVER (ORDER BY snapshot_date) AS btc_prev_close
  FROM (${analytics.sentiment_daily})
  LEFT JOIN (SELECT * FROM (${analytics.price_history}) WHERE coin_id = 'bitcoin')
    USING (snapshot_date)
), units AS (
  SELECT *, ((btc_close - btc_prev_close) * 100000000)::HUGEINT AS rise,
         (btc_prev_close * 100000000)::HUGEINT AS base
  FROM days
)
SELECT * EXCLUDE (rise, base),
       ((rise * 20000 + sign(rise) * base) // nullif(2 * base, 0) * 0.01)::DECIMAL(38, 2)
         AS btc_daily_change_pct
FROM units
