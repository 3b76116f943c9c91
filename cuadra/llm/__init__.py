"""Operators for preparing text corpora: language, quality, toxicity, duplicates, tokens and packing."""
