"""Continuous loads and aggregates over arriving CSV exports (Structured Streaming)."""
