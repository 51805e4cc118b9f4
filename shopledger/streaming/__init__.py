"""Structured Streaming jobs: live aggregates and continuous sale posting."""
