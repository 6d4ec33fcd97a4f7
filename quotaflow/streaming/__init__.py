"""Structured Streaming jobs over landing responses."""
