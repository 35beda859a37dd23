"""Index storage and maintenance jobs."""
