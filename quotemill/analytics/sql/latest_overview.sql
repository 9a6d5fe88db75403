WITH labelled AS (
  SELECT *, [
    '$' || round_even(total::DECIMAL(28, 2) * if(total >= 1000000000, 0.000000001, 0.000001), 2)
           ::DECIMAL(30, 2) || if(total >= 1000000000, 'B', 'M')
    FOR total IN [total_market_cap, total_volume]] AS amounts
  FROM (${analytics.market_overview})
)
SELECT snapshot_date, amounts[1] AS market_cap_label, amounts[2] AS volume_label,
       '$' || format('{:,}', round_even(btc_price, 0)::BIGINT) AS btc_price_label,
       btc_dominance::DOUBLE || '%' AS btc_dominance_label
FROM labelled
