"""Table-level operators: each maps DataFrames to a DataFrame."""
