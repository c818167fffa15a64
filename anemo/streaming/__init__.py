"""Structured Streaming jobs for readings and CSV files that land continuously."""
