"""Corpus preparation for language model training: filtering, deduplication, search, mixing and tokenization.

The operators take and return DataFrames. They read only the specified columns, so other input columns
cannot collide with their internal ones. Nothing else in the library depends on this package.
"""
