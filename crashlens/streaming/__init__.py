"""Incremental ingestion of feed files as they arrive."""
