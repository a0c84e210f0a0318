"""Structured Streaming jobs and the helpers that run them."""
