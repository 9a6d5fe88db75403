-- btc_cap and eth_cap as percentages of cap, rounded once in whole hundredths.
(((COLUMNS('^(btc|eth)_cap$') * 100)::HUGEINT * 20000 + (cap * 100)::HUGEINT)
  // nullif((cap * 200)::HUGEINT, 0) * 0.01)::DECIMAL(6, 2) AS "\1_dominance"
