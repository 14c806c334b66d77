"""Rules for cleaning raw registry records, assigning counties and scoring data quality."""
