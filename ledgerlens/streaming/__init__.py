"""Structured Streaming jobs: exactly-once ingestion and continuously updated results."""
