"""Structured Streaming jobs over landed contact files."""
