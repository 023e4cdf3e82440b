"""Structured Streaming jobs over the extracts read as streams of versions."""
