"""Data quality audits for provider records, lookup tables and source feeds."""
