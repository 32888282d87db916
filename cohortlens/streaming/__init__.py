"""Incremental ingest of delivered field cells with Structured Streaming."""
