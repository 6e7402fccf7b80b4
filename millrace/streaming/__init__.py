"""Structured Streaming jobs over arriving log lines and corpus lines."""
