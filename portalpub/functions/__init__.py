"""Column expressions used across the jobs; each helper returns a Column or adds columns."""
