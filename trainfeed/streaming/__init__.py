"""Structured Streaming jobs for uploads, batch logs and trial reports."""
