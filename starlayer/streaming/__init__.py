"""Structured Streaming ingestion, de-duplication and windowed aggregation jobs."""
