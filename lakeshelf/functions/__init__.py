"""Column expressions and adapters for user functions."""
