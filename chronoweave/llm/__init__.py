"""Operators that turn a corpus of documents into language-model training data.

Each module holds one operator with its own interface on DataFrames, and the
query that applies it to the ``documents`` table.  Nothing else in the library
imports this subpackage.
"""
