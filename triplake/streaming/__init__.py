"""Structured Streaming queries: the silver ingest and the live reports."""
