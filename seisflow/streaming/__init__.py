"""Structured Streaming ingestion of arriving feed documents."""
