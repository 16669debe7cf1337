"""Structured Streaming jobs: live decisions, live progress and incremental ingest."""
