"""Operators for preparing text corpora: deduplication, extraction, tokenising, scoring, search and packing."""
