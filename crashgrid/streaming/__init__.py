"""Structured Streaming jobs: stored minute windows, live joins, scoring and serving."""
