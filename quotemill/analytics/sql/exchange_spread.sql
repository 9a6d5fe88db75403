SELECT symbol, timestamp, count(*)::INT AS exchanges, min(close) AS min_close,
       max(close) AS max_close,
       first(source ORDER BY close, source) AS cheapest_source,
       first(source ORDER BY close DESC, source) AS dearest_source,
       (max_close - min_close)::DOUBLE / min_close::DOUBLE * 100 AS spread_pct
FROM processed_exchange WHERE close > 0 AND volume > 0 GROUP BY symbol, timestamp
HAVING exchanges >= 2
