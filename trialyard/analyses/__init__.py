"""Analytical queries on the registry. Each takes DataFrames and returns a DataFrame."""
