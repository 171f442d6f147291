"""Structured Streaming versions of the ingest, parse, upsert and catalog jobs."""
