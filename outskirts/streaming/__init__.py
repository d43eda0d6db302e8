"""Structured Streaming jobs that incrementally update a result table and resume from their checkpoint."""
