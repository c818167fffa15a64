"""Preparing text for training language models: extraction, filtering, deduplication, mixing and sharding."""
