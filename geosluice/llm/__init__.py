"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Per-document operators are column
functions, so they need no shuffle and cannot cause column name collisions. Corpus-level
operators read only the columns they specify.
"""
