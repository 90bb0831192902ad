"""Operators for preparing language-model training data: counting, filtering, deduplication, mixing, encoding."""
