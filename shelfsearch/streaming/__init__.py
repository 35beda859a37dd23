"""Structured Streaming jobs for uploads, searches, keystrokes and result clicks."""
