"""Column expressions and other helpers that operate on values rather than DataFrames."""
