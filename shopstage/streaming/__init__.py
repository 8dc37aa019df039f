"""Structured Streaming jobs that keep staged tables and counts current as raw rows arrive."""
