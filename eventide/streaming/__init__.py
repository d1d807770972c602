"""Structured Streaming twins of the jobs."""
