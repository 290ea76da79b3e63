"""Structured Streaming versions of the ingest, de-duplication and rollup jobs."""
