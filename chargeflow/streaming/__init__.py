"""Ingestion of staged charge files: batch loads and an incremental stream."""
