"""Preparation of text corpora for language-model training.

Each module holds one operation on a DataFrame of documents; ``queries`` applies them to a
folder of tables.  Nothing else in the library depends on this package.
"""
