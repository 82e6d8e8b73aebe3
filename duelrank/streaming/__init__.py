"""Structured Streaming consumers that update stored tables with exactly-once semantics."""
