SELECT * EXCLUDE (feed, failed_rules) FROM (${operators.row_verdicts}) WHERE feed = 'sentiment'
