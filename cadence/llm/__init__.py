"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.
"""
