-- Each coin's last snapshot.
SELECT * FROM processed_market
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_time DESC, source DESC) = 1
