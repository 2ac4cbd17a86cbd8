"""Structured Streaming jobs: continuous import of export lines or of landed CSV files, and
daily market revenue."""
