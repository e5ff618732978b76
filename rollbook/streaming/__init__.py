"""Structured Streaming jobs that incrementally update tables as pages, records and calls arrive."""
