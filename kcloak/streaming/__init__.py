"""Structured Streaming versions of the ingest, upsert, monitoring and request jobs."""
