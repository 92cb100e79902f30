"""Column expressions for arithmetic, time-series frequencies, identifiers and literals."""
