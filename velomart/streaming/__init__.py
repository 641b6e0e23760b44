"""Structured Streaming ingestion of landed feeds into silver and continuously updated tables."""
