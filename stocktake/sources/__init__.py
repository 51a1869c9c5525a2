"""Table sources and sinks: Parquet scans of the visit fact and lookups, saved stages."""
