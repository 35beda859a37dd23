"""Predefined jobs over a folder of the site's Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed in plain SQL,
an equivalent DuckDB query is defined next to the function as a ``*_SQL`` constant, and the tests compare the two.
"""
