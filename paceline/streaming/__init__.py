"""Structured Streaming jobs that update warehouse datasets with exactly-once semantics."""
