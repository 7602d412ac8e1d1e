"""Incremental ingestion of newly delivered extracts with Structured Streaming."""
