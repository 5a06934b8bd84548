"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They select only the
columns they need, so extra columns cannot cause name collisions. Nothing else in the library
depends on this package.
"""
