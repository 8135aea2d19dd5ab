"""Structured Streaming jobs over the growing purchase export."""
