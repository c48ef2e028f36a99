"""Column expressions for JSON parsing, UTC timestamps, safe arithmetic and strings."""
