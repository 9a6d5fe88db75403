WITH outcomes AS (${operators.rule_outcomes}), counts AS (
  SELECT feed, fetched_at, count(DISTINCT row_id) AS total,
         count(DISTINCT row_id) FILTER (broken) AS rejected_rows
  FROM outcomes GROUP BY ALL
), messages AS (
  SELECT feed, fetched_at, string_agg(label || ': ' || n || ' rows', '; ' ORDER BY rule_no)
    AS errors
  FROM (SELECT feed, fetched_at, rule_no, label, count(*) AS n FROM outcomes WHERE broken
    GROUP BY ALL)
  GROUP BY ALL
), spikes AS (
  SELECT 'market' AS feed, fetched_at,
         'Price spike anomalies detected: ' || count(*) || ' rows' AS warnings
  FROM (${operators.market_values}) WHERE abs(price_change_24h) > 50 GROUP BY fetched_at
)
SELECT feed, fetched_at, total - rejected_rows AS valid_rows, rejected_rows, errors, warnings,
       feed <> 'market' OR total > rejected_rows AS is_valid
FROM counts LEFT JOIN messages USING (feed, fetched_at) LEFT JOIN spikes USING (feed, fetched_at)
