"""DataFrame operators: dimensions, rollups, lookups, bid rules and checks."""
