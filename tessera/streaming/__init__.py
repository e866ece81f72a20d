"""Structured Streaming jobs: landing, trend alerts, question ingestion, saved lists."""
