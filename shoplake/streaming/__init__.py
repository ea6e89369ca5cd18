"""Structured Streaming versions of the incremental shop jobs."""
