"""Structured Streaming jobs over arriving raw extract files."""
