"""Structured Streaming jobs: snapshot ingestion, acceptance reports and live boards."""
