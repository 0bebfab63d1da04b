"""Audits of stored activities, feed payloads and sync freshness."""
