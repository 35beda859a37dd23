"""Readers and writers for tables, corpus folders and the text, JSON and XML exchange formats."""
