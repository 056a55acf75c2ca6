"""Structured Streaming jobs: ingestion into the store and live counters."""
