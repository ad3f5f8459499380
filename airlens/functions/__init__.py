"""Column expressions and aggregate helpers used by the operators."""
