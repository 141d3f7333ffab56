"""Structured Streaming jobs: ingest and running aggregates over readings."""
