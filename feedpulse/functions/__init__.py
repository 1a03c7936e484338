"""Column expressions and array operations used by the operators."""
