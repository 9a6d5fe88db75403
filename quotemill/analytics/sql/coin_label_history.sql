WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_time, source) AS n,
         row_number() OVER (PARTITION BY coin_id, symbol, name ORDER BY snapshot_time, source)
           AS same
  FROM processed_market
)
SELECT coin_id, row_number() OVER in_order::INT AS version_no, symbol, name,
       min(snapshot_time) AS valid_from, lead(min(snapshot_time)) OVER in_order AS valid_to,
       count(*) AS snapshots
FROM numbered GROUP BY coin_id, symbol, name, n - same
WINDOW in_order AS (PARTITION BY coin_id ORDER BY min(n))
