"""DataFrame operators: routing, tables, ordered scans, windows, JSON codecs, lookups and UDF hooks."""
