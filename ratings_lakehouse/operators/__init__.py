"""DataFrame operators: typing, dedup, enrichment, validation, aggregation, windows."""
