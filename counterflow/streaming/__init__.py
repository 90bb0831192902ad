"""Structured Streaming jobs: load files as they land, keep derived tables current."""
