"""Structured Streaming jobs: bronze landing, payment totals and gold revenue."""
