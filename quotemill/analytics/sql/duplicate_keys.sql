SELECT coin_id, snapshot_time, source, count(*) AS copies, count(DISTINCT price) AS distinct_prices,
       min(id) AS first_id
FROM raw_coin_market GROUP BY ALL HAVING copies > 1
