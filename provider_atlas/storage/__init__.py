"""Sinks: Parquet tables with atomic writes, their catalog entries, CSV exports and databases."""
