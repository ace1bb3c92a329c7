"""Structured Streaming jobs over the capture stream, and batch merges."""
