"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a 64-bit ``doc_id`` and a ``text`` column. Operators read only their documented columns, so
other columns can have any name. Operators that filter or upsample documents return the input columns unchanged.
"""
