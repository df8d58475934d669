"""Structured Streaming jobs over view-count files as they arrive."""
