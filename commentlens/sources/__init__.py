"""Readers for comment tables and delivered comment files."""
