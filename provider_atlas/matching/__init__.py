"""Entity resolution: detect duplicate provider records and group providers by practice."""
