"""Sync athletes' activities from a paginated web API and report on their running, using Spark."""

__version__ = "0.1.0"
