"""Output sinks: the caller's warehouse, and Parquet tables with idempotent writes."""
