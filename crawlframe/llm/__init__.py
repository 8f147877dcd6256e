"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or vectors) and the
ready-made job that applies it to a table folder. Nothing outside this
subpackage imports it.
"""
