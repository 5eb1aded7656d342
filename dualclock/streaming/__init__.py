"""Structured Streaming jobs over frame and detection files."""
