"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` has
one function of (session, table folder) per result. Operators take any
DataFrame with an integer id column and a text column, read a null text as
an empty one, and ignore further columns.
"""
