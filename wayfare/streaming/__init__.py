"""Structured Streaming jobs over arriving trip and text files."""
