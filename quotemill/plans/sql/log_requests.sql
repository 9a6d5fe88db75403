WITH calls AS (
  SELECT * EXCLUDE (doc, items) FROM (${sources.candle_responses})
  UNION ALL SELECT * EXCLUDE (doc, items) FROM (${sources.sentiment_responses})
  UNION ALL
  SELECT * EXCLUDE (doc), status = 'success' AND json_type(doc) = 'ARRAY'
         AND len([kind FOR kind IN json_type(doc, '$[*]') IF kind <> 'OBJECT']) = 0
  FROM (SELECT *, try_cast(body AS JSON) AS doc FROM api_responses
    WHERE api_name = 'coingecko_market')
)
SELECT api_name, fetched_at AS timestamp, if(bool_or(usable), 'success', 'failed') AS status,
       sum(duration)::DECIMAL(20, 4) AS duration
FROM (SELECT DISTINCT * EXCLUDE (response_id) FROM calls) GROUP BY api_name, fetched_at
