"""Operators for preparing text corpora: filtering, deduplication, mixing, packing and formatting."""
