"""Preparing text corpora for training: cleaning, deduplication, mixing, encoding and vector search."""
