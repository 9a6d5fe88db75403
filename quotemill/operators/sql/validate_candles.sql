SELECT * EXCLUDE (feed) FROM (${operators.row_verdicts}) WHERE feed = 'candles'
