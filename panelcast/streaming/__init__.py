"""Structured Streaming jobs over the judgments feed."""
