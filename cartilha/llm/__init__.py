"""Operators that turn a raw text corpus into training data for language models.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators treat null text as
empty, process texts in full, and return an empty result for empty input. Other columns are ignored or passed
through regardless of name, unless an operator overwrites one with an output column of the same name.

Nothing else in the library depends on this package.
"""
