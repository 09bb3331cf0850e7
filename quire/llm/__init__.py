"""Corpus preparation for language models: near duplicates, archives, tokens, filters."""
