"""Readers that parse landed files, API pages and messages into DataFrames."""
