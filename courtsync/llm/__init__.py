"""Operators for building text corpora: filtering, deduplication, extraction and packing."""
