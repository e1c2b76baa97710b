"""Corpus preparation for language-model training: cleaning, deduplication, mixing and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that report on
documents read only their documented input columns. Operators that filter or repeat documents pass
all columns through unchanged, regardless of their names.
"""
