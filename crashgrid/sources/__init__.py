"""Readers and writers: fixed-schema tables, raw extracts, feeds and replies."""
