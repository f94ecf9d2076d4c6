"""DataFrame operators: parsing, lookups, counting, shares, reports and sinks."""
