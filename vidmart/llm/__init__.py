"""Operators that turn crawled documents into language-model training data.

Each module holds one operator with its own interface. ``queries`` applies them
to the stored tables. Nothing outside this package imports it.
"""
