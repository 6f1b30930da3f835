"""Structured Streaming jobs that process rate-update events."""
