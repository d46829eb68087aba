"""Match data sources: Parquet tables, the feed's HTTP API and landed files."""
