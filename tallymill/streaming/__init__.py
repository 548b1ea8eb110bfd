"""Structured Streaming jobs that count every message exactly once, regardless of late arrival or restarts."""
