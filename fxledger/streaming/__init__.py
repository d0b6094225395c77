"""Structured Streaming jobs over landed quotes and provider responses."""
