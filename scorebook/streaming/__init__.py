"""Structured Streaming jobs over delivered CSV lines."""
