"""Structured Streaming versions of the posting-driven jobs."""
