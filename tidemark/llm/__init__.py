"""Operators for preparing language-model training data: scoring, deduplication, tokenizing and packing."""
