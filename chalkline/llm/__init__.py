"""Operators that turn a text corpus into training data: filtering, deduplication, tokenization and packing.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with ``vec_id`` and
``embedding``. They read only their documented columns, so other columns can have any name.
The rest of the library does not depend on this subpackage.
"""
