"""Column expressions for text, geometry, numeric parsing and dates."""
