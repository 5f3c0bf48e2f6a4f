"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface (DataFrames in and
out); `queries` applies them to the stored tables of a data folder.
"""
