"""Column expressions and scalar helper functions."""
