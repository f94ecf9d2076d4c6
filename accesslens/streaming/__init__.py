"""Structured Streaming jobs: running reports and per-batch rollups."""
