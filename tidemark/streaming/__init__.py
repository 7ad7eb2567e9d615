"""Restartable Structured Streaming jobs over feed and answer files."""
