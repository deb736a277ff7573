"""Read-only reports that take tables as DataFrames and return a DataFrame."""
