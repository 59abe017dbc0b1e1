"""Data sources and sinks: raw files, Parquet tables and SQL databases."""
