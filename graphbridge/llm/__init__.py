"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; `queries` holds
thin jobs over a folder of tables. Nothing else in the package imports this one.
"""
