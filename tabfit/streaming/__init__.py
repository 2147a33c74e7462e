"""Structured Streaming jobs: the request scorer."""
