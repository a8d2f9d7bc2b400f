"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator documents how it handles
nulls, duplicate rows and column name collisions. All operators process the full text and
return an empty result for empty input. Nothing outside this package depends on it.
"""
