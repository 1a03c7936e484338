"""Prepare language model training data from a text corpus.

The operators read *documents*: rows with a `doc_id` and a `text`. IDs are expected to be unique,
and each operator's docstring describes how it handles duplicates. Operators that return a report
ignore all other columns; those that return documents pass them through.
"""
