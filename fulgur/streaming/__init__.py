"""Structured Streaming jobs: the continuous ingest and live pane counts."""
