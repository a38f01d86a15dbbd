"""Structured Streaming jobs: intake applied to form lines as they land."""
