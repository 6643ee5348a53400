"""Structured Streaming jobs over the key-arrival stream."""
