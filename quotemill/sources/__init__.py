"""Data sources and sinks: feed payloads, Parquet tables, archives and databases."""
