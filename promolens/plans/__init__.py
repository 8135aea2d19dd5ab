"""Report plans: each function maps clean DataFrames to one report DataFrame."""
