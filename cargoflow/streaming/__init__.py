"""Structured Streaming jobs over the tracking-scan feed."""
