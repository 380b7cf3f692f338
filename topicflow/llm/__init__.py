"""Preparing text corpora for training language models: deduplication, filtering, mixing, packing, archives."""
