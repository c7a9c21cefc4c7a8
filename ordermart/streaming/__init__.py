"""Structured Streaming jobs: live monthly revenue and delivered-file ingestion."""
