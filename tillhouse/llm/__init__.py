"""Prepare text, conversations and embeddings as training data for language models.

Document tables have ``doc_id`` and ``text`` columns. Throughout this package, null text is treated
as an empty string, offsets are zero-based, end-exclusive code point positions, and output columns
overwrite input columns of the same name. No other part of the library imports this package.
"""
