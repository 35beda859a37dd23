"""LLM training data preparation: ingestion, cleaning, scoring, source mixing and sequence packing.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns. Extra columns may have
any name: filters pass them through, and reports omit them.
"""
