"""Batch jobs that update a warehouse. Each job commits its output atomically."""
