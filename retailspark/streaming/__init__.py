"""Structured Streaming and incremental versions of the order jobs."""
