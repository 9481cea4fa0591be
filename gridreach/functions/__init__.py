"""Column expressions for strict value parsing, text formatting, aggregates, distances and WKB geometry."""
