"""Structured Streaming jobs that update stores and running totals as new files arrive."""
