"""Structured Streaming jobs: continuous loads and incrementally maintained marts."""
