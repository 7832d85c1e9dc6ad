"""Data-quality reports. Each takes layers as DataFrames, either computed or read from storage, and returns a table."""
