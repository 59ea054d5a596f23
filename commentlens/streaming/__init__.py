"""Structured Streaming ingestion of delivered comment files."""
