"""Structured Streaming versions of the trip jobs."""
