"""Corpus preparation for language-model training.

Each module holds one operator over tables of texts, pages or vectors.
``jobs`` applies them to the tables of a data folder.  Nothing outside this
subpackage imports it.
"""
