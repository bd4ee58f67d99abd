"""Structured Streaming jobs: current-quote upsert, feed ingest and the maintained analyses."""
