"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the
library depends on this subpackage.
"""
