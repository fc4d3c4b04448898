"""Operators that prepare text for training language models.

Each module holds one operator with a general interface on DataFrames and a
query that applies it to the tables of a folder.
"""
