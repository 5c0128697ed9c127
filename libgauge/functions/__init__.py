"""Column expressions for strict JSON parsing, UTC dates and package names."""
