"""Structured Streaming jobs: labelling, hourly counts, merges and upload ingestion as data arrives."""
