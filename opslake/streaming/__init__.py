"""Structured Streaming ingestion of a landing folder of CSV batch files."""
