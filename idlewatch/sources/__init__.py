"""Readers with fixed schemas, as batches or as streams."""
