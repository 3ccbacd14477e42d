"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes a DataFrame with ``doc_id`` and
``text`` (other columns are ignored) and returns a DataFrame. ``queries``
applies them to the tables of a folder.
"""
