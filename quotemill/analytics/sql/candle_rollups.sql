SELECT symbol, source, grain, date_trunc(grain, timestamp)::DATE AS period_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) AS close, sum(volume) AS volume, count(*) AS candles,
       sum(c.close::DOUBLE * c.volume::DOUBLE) / nullif(sum(c.volume), 0)::DOUBLE AS vwap
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM processed_exchange) c GROUP BY ALL
