"""Structured Streaming jobs over post and quote streams."""
