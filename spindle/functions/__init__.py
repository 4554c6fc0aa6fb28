"""Column expressions used across the report: all built-in, none in Python."""
