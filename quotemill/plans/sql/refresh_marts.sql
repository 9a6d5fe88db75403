WITH entries AS (
  SELECT 'coin_summary' AS mart, snapshot_date, latest_price::DECIMAL(38, 8) AS control
  FROM (${analytics.coin_summary})
  UNION ALL SELECT 'market_overview', snapshot_date, total_market_cap::DECIMAL(38, 8)
  FROM (${analytics.market_overview})
  UNION ALL SELECT 'top_gainers', snapshot_date, price_change_24h FROM (${analytics.top_gainers})
  UNION ALL SELECT 'top_losers', snapshot_date, price_change_24h FROM (${analytics.top_losers})
  UNION ALL SELECT 'volume_trends', snapshot_date, daily_volume FROM (${analytics.volume_trends})
  UNION ALL SELECT 'price_history', snapshot_date, close_price FROM (${analytics.price_history})
  UNION ALL SELECT 'sentiment_daily', snapshot_date, avg_index FROM (${analytics.sentiment_daily})
  UNION ALL SELECT 'run_health_daily', snapshot_date, total_runs
  FROM (${analytics.run_health_daily})
)
SELECT mart, snapshot_date, count(*) AS row_count, sum(control) AS control_total,
       TIMESTAMP '2025-06-30 18:30' AS updated_at
FROM entries GROUP BY mart, snapshot_date
