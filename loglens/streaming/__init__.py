"""Structured Streaming versions of the log jobs."""
