"""Structured Streaming jobs: bronze ingest of arriving files and marts kept
current as orders, lines and payments stream in."""
