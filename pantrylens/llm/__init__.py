"""Operators that turn a raw text corpus into training data for language models.

Each operator is a module of DataFrame transformations. ``queries`` applies them to the tables in
a directory. Nothing else in the library depends on this package.
"""
