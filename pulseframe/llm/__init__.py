"""Operators that turn a crawled corpus into training data: filtering, deduplication, masking, mixing, packing."""
