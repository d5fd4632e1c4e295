"""Operators that turn a raw corpus into training data for language models.

Documents have the schema `(doc_id, text, ...)`. Null text is treated as empty, and other columns never
affect the result. Nothing else in the library imports this package.
"""
