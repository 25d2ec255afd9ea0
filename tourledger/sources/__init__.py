"""Data sources and sinks: Parquet folders, CSV exports and SQL databases."""
