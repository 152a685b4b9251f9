"""Incremental range-file ingestion and streaming occurrence features."""
