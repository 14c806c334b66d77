"""Models that impute missing registry values and flag records and counties for review."""
