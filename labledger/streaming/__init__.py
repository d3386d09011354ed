"""Structured Streaming jobs: grades, bonus requests, reservations and reports as they arrive."""
