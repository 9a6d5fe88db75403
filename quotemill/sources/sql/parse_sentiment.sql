SELECT * EXCLUDE (fetched_at) FROM (${sources.sentiment_items})
