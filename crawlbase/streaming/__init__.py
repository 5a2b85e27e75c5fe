"""Continuous ingest: Structured Streaming jobs that keep the crawl state current."""
