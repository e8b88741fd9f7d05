"""Structured Streaming forms of ingestion and warehouse maintenance."""
