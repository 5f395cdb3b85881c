"""Structured Streaming jobs over the line topics and landing feed files."""
