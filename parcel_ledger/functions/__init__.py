"""Column expressions for parsing dirty string data."""
