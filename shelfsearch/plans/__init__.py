"""Reusable DataFrame operations that handle data skew."""
