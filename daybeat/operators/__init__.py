"""Metric transformations that take event DataFrames and return result DataFrames."""
