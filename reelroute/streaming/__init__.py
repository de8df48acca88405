"""Structured Streaming jobs, each of which incrementally maintains one output table."""
