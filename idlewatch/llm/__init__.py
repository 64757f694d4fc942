"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents or vectors:
secret scans, near and exact duplicate removal, sharding, quality, language
and toxicity scores, mixing, packing and nearest-neighbour search. ``jobs``
applies them to a folder of tables.
"""
