"""Text corpus preparation for language-model training: scoring, deduplication and packing.

Nothing else in the library depends on this package.
"""
