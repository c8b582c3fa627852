"""Structured Streaming forms of the streaming jobs."""
