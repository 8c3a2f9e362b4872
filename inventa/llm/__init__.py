"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
``documents`` and ``conversations`` tables of a folder.
"""
