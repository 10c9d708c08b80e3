"""Structured Streaming versions of ingestion, dedup and the daily metrics."""
