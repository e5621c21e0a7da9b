"""Table operations: each takes DataFrames and returns a DataFrame."""
