"""Structured Streaming jobs: incremental rollups and streaming attribution."""
