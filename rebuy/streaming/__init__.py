"""Structured Streaming jobs over arriving invoice-line files."""
