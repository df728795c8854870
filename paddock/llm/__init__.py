"""Corpus operators for language-model training data: extraction, deduplication, mixing, scoring and packing."""
