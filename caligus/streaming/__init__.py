"""Structured Streaming jobs over the object-store listing."""
