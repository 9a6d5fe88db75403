WITH listings AS (
  SELECT coin_id, snapshot_time::DATE AS trend_date, count(DISTINCT snapshot_time) AS mentions,
         min(snapshot_time) AS first_seen
  FROM (${sources.parse_trending}) WHERE coin_id IS NOT NULL GROUP BY ALL
), priced AS (
  SELECT listings.*,
         last(price ORDER BY snapshot_time, source) FILTER (snapshot_time <= first_seen)
           AS price_before,
         last(price ORDER BY snapshot_time, source)
           FILTER (snapshot_time > first_seen AND snapshot_time <= first_seen + INTERVAL 24 HOUR)
           AS price_after
  FROM listings LEFT JOIN processed_market USING (coin_id) GROUP BY ALL
)
SELECT *, (price_after - price_before)::DOUBLE / nullif(price_before, 0)::DOUBLE * 100 AS change_pct
FROM priced
