"""Corpus operators for language-model training data.

Each module holds one operator over tables of documents or web pages; nothing
else in the library imports this package.
"""
