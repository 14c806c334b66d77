"""Reports on provider supply by county, specialty and practice site."""
