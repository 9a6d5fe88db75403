SELECT * EXCLUDE (both_lead) FROM (${analytics.leader_pairs}) WHERE both_lead AND coin_a < coin_b
