"""Structured Streaming jobs: incremental ingest and incrementally maintained aggregates."""
