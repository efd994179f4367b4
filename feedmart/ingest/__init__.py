"""Ingestion of feed responses into raw rows: validation, load position tracking and feed health monitoring."""
