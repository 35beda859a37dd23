"""Indexing, search, suggestion and log operators. Each takes DataFrames and returns DataFrames."""
