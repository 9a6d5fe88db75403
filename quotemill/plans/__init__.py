"""Jobs that modify stored tables: loads, mart refreshes, the hourly run and maintenance."""
