"""Column expressions for parsing and formatting."""
