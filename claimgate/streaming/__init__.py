"""Structured Streaming versions of the RAW ingest, the event fact and the event-type counts."""
