"""Structured Streaming jobs: appends, windows, upserts and change capture per micro-batch."""
