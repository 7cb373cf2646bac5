"""Structured Streaming jobs over the order and item topics."""
