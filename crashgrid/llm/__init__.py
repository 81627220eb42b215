"""Preparation of text corpora for language models: sharding, tokens, chat
formatting, filters, near duplicates, benchmark leaks and languages."""
