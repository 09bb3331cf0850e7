"""Structured Streaming versions of the log and review jobs."""
