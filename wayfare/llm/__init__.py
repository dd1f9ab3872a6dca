"""Operators for preparing language-model training data, and the queries that apply them to a corpus.

Nothing else in the library imports this subpackage.
"""
