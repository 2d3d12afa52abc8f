"""Structured Streaming jobs: stream debounce, change listener and streaming refresh."""
