SELECT *, duplicate_rows + null_prices + negative_values = 0 AS passed FROM (
  SELECT (SELECT count(*) FROM (${analytics.duplicate_keys})) AS duplicate_rows,
         (${analytics.null_prices}) AS null_prices,
         (${analytics.negative_values}) AS negative_values,
         (SELECT count(*) FROM (${analytics.stale_coins})) AS missing_snapshots)
