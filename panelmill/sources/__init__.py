"""Readers that parse raw vendor tables, CSV files and workbooks into typed rows."""
