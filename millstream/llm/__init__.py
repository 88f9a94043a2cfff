"""Preparation of text corpora for language models: tokens, duplicates, privacy, packing, scoring, sharding."""
