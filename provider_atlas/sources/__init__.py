"""Readers for Parquet tables, Parquet and CSV source files, census responses and raw CSV lines."""
