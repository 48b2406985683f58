"""Operators that turn a document corpus into language-model training data.

Unless noted otherwise, they take DataFrames with ``doc_id`` and ``text`` columns. They select the
columns they need first, so other columns can't cause name collisions. Nothing else in the library
imports this package.
"""
