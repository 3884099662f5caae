"""Corpus preprocessing for LLM training: extraction, scoring, deduplication and sequence packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and read
only their documented columns. Other columns are ignored, regardless of their names. Null text is
treated as an empty string, text is never truncated, and empty input gives empty output. Each
operator documents how it handles null and duplicate ids.

Nothing else in Starcast depends on this package.
"""
