"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents``-like table; ``jobs`` runs
them over the tables of a folder. Nothing else in the library imports this
package.
"""
