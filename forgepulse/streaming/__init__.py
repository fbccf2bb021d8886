"""Structured Streaming pipelines that incrementally update stored tables."""
